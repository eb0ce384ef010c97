-- Each contract's pending feed row that counts, with its utility's zone.
SELECT e.*, u.load_zone
FROM enrollments e JOIN utilities u USING (ldc)
WHERE complete = 0 AND acct_prod_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY acct_prod_id
    ORDER BY date_provisioned DESC NULLS LAST, ldc DESC, account DESC NULLS LAST, campaign DESC NULLS LAST,
        offer DESC NULLS LAST, muni_agg DESC NULLS LAST, startdate DESC NULLS LAST, enddate DESC NULLS LAST,
        dropdate DESC NULLS LAST
) = 1
