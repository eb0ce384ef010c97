SELECT e.acct_prod_id, h.state, h.version_date, h.hrr_id
FROM enrollments e
LEFT JOIN utilities u USING (ldc)
LEFT JOIN hedge_ratios h ON h.state = u.state AND h.version_date::TIMESTAMP <= e.date_provisioned
WHERE e.acct_prod_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY e.acct_prod_id ORDER BY h.version_date DESC NULLS LAST, h.state DESC, h.hrr_id
) = 1
