-- Each contract's hedged energy in the coming months, flagged or not.
WITH flagged AS (SELECT * REPLACE (1 AS recalc) FROM contracts)
SELECT acct_prod_id, offercode, yr, mo, tot_usg * if(pricing = 'fixed', hedge_scale, v.scale) AS kwh
FROM (WITH contracts AS (FROM flagged) FROM $contract_month_usage)
JOIN $split_by_product_type o USING (offercode)
JOIN $calendar_months m USING (yr, mo)
JOIN utilities u USING (ldc)
LEFT JOIN variable_curve v ON v.state = u.state AND v.period = if(months_ahead > 6, -1, months_ahead)
WHERE months_ahead >= 0 AND (pricing = 'fixed' OR pricing = 'variable' AND v.period IS NOT NULL)
