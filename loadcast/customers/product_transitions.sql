WITH kinds AS (
    SELECT account, startdate, acct_prod_id,
        CASE WHEN green_perc > 0 THEN 'green' WHEN green_perc = 0 THEN 'brown' ELSE 'unknown' END
            || if(auto_renew = 1, '_renewal', '_term') AS from_kind
    FROM contracts LEFT JOIN campaigns USING (campaign_id) LEFT JOIN offers USING (offercode)
    WHERE account IS NOT NULL AND startdate IS NOT NULL
), moves AS (
    SELECT *, lead(from_kind, 1, 'none') OVER (PARTITION BY account ORDER BY startdate, acct_prod_id) AS to_kind
    FROM kinds
)
SELECT from_kind, to_kind, count(*) AS n_moves, count(DISTINCT account) AS n_accounts,
    count(*) / sum(count(*)) OVER (PARTITION BY from_kind) AS move_share
FROM moves
GROUP BY from_kind, to_kind
