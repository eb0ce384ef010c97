WITH traced AS (
    SELECT c.*, own.ldc IS NOT NULL AS has_utility, k.campaign_id IS NOT NULL AS has_campaign,
        k.muni_agg_hold AS campaign_hold, o.offercode, p.e_type, priced.state
    FROM $dated_contracts c
    LEFT JOIN utilities own ON own.ldc = c.ldc
    LEFT JOIN campaigns k ON k.campaign_id = c.campaign_id
    LEFT JOIN offers o ON o.offercode = k.offercode
    LEFT JOIN utilities priced ON priced.ldc = o.ldc
    LEFT JOIN products p ON p.rto = priced.rto AND p.product = o.product
),
spanned AS (SELECT * FROM traced JOIN $calendar_months m ON month_start BETWEEN start_month AND end_month),
profiled AS (SELECT * FROM spanned SEMI JOIN usage_profile USING (row_id, mo)),
hedged AS (
    SELECT * FROM profiled p
    WHERE e_type <> 5 OR months_ahead >= 0 AND EXISTS (
        FROM variable_curve v WHERE v.state = p.state AND v.period = if(months_ahead > 6, -1, months_ahead)
    )
),
classified AS (
    SELECT acct_prod_id, n,
        CASE
            WHEN NOT has_utility THEN 'unknown_utility'
            WHEN NOT has_campaign THEN 'no_campaign'
            WHEN campaign_hold IS DISTINCT FROM 0 THEN 'on_hold'
            WHEN offercode IS NULL THEN 'no_offer'
            WHEN e_type IS NULL THEN 'no_product_type'
            WHEN startdate IS NULL OR enddate IS NULL OR dropdate IS NULL THEN 'null_date'
            WHEN row_id NOT IN (SELECT row_id FROM spanned) THEN 'no_months'
            WHEN row_id NOT IN (SELECT row_id FROM profiled) THEN 'no_profile'
            WHEN n IS NULL THEN 'no_curve'
            ELSE 'included'
        END AS reason
    FROM traced LEFT JOIN (SELECT row_id, count(*) AS n FROM hedged GROUP BY row_id) USING (row_id)
)
SELECT acct_prod_id, reason, if(reason = 'included', n, 0)::INT AS n_months FROM classified
