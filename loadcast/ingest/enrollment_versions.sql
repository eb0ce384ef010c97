WITH cleaned AS (
    SELECT acct_prod_id, ldc, replace(account, '''', '') AS account, campaign, coalesce(offer, '') AS offer,
        startdate, enddate, dropdate, date_provisioned AS valid_from
    FROM enrollments
    WHERE acct_prod_id IS NOT NULL AND date_provisioned IS NOT NULL
), statements AS (
    SELECT *, (ldc, account, campaign, offer, startdate, enddate, dropdate) AS terms
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY acct_prod_id, valid_from
        ORDER BY ldc DESC NULLS LAST, account DESC NULLS LAST, campaign DESC NULLS LAST, offer DESC,
            startdate DESC NULLS LAST, enddate DESC NULLS LAST, dropdate DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM statements
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY acct_prod_id ORDER BY valid_from)
)
SELECT acct_prod_id, (row_number() OVER timeline)::INT AS version_no, ldc, account, campaign, offer,
    startdate, enddate, dropdate, valid_from, lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY acct_prod_id ORDER BY valid_from)
