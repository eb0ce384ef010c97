WITH classified AS (
    SELECT u.state, c.term, annual_kwh,
        CASE
            WHEN u.state IS NULL THEN 'no_state'
            WHEN c.hrr_id IS NULL THEN 'no_version'
            WHEN NOT EXISTS (FROM hedge_ratios v WHERE v.hrr_id = c.hrr_id AND v.state = u.state) THEN 'unknown_version'
            WHEN h.term IS NULL THEN 'no_term'
            WHEN h.scale IS NULL THEN 'null_scale'
            ELSE 'covered'
        END AS status
    FROM $sized_contracts c
    LEFT JOIN utilities u USING (ldc)
    LEFT JOIN hedge_ratios h ON h.hrr_id = c.hrr_id AND h.state = u.state AND h.term = c.term
    WHERE is_active AND auto_renew = 0
)
SELECT state, term, status, count(*) AS n_contracts, sum(annual_kwh) AS annual_kwh FROM classified GROUP BY ALL
