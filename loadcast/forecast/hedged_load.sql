-- Both rollups, with the contract that represents each row.
WITH typed AS (
    SELECT * FROM $contract_month_usage m JOIN $split_by_product_type o USING (offercode)
), scaled AS (
    SELECT typed.*, hedge_scale AS factor FROM typed WHERE pricing = 'fixed'
    UNION ALL
    SELECT typed.*, v.scale
    FROM typed
    JOIN $calendar_months m USING (yr, mo)
    JOIN utilities u USING (ldc)
    JOIN variable_curve v ON v.state = u.state AND v.period = if(months_ahead > 6, -1, months_ahead)
    WHERE pricing = 'variable' AND months_ahead >= 0
)
SELECT offercode, yr, mo,
    sum(factor * tot_usg) AS tot_usg, sum(factor * on_pk_usg) AS on_pk_usg, sum(factor * off_pk_usg) AS off_pk_usg,
    sum(factor * pk_demand) AS pk_demand, sum(factor * net_plc) AS net_plc, sum(factor * cap_plc) AS cap_plc,
    pricing, min(acct_prod_id) AS acct_prod_id
FROM scaled
GROUP BY ALL
