WITH RECURSIVE mentions AS (
    SELECT DISTINCT acct_prod_id, trim(replace(raw, '''', ''), ' ') AS account
    FROM (SELECT acct_prod_id, account AS raw FROM enrollments UNION SELECT acct_prod_id, account FROM contracts)
    WHERE acct_prod_id IS NOT NULL AND trim(account, '0') <> ''
), pairs AS (
    SELECT DISTINCT a.account, b.account AS other FROM mentions a JOIN mentions b USING (acct_prod_id)
), reachable AS (
    SELECT account, other FROM pairs
    UNION
    SELECT r.account, p.other FROM reachable r JOIN pairs p ON p.account = r.other
), grouped AS (
    SELECT account, min(other) AS group_account FROM reachable GROUP BY account
), sizes AS (
    SELECT group_account, count(DISTINCT account) AS n_accounts, count(DISTINCT acct_prod_id) AS n_contracts
    FROM grouped JOIN mentions USING (account)
    GROUP BY group_account
)
SELECT * FROM grouped JOIN sizes USING (group_account)
