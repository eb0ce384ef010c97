WITH seen AS (
    SELECT replace(account, '''', '') AS account, acct_prod_id, date_provisioned
    FROM enrollments
    WHERE acct_prod_id IS NOT NULL AND account IS NOT NULL AND date_provisioned IS NOT NULL
), gaps AS (
    SELECT *, date_provisioned - lag(date_provisioned) OVER (PARTITION BY account ORDER BY date_provisioned) AS gap
    FROM seen
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 168 HOURS) OVER (PARTITION BY account ORDER BY date_provisioned) AS burst
    FROM gaps
)
SELECT account, min(date_provisioned) AS first_at, max(date_provisioned) AS last_at,
    count(*) AS n_rows, count(DISTINCT acct_prod_id) AS n_contracts
FROM numbered
GROUP BY account, burst
HAVING n_contracts >= 2
