WITH RECURSIVE terms AS $served_terms,
linked AS (
    SELECT t.acct_prod_id, p.acct_prod_id AS previous_id, t.campaign_id, t.startdate
    FROM terms t
    LEFT JOIN terms p ON p.ldc = t.ldc AND p.account = t.account AND p.startdate < t.startdate
        AND t.startdate::DATE - p.effective_end::DATE IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY t.acct_prod_id ORDER BY p.effective_end DESC, p.acct_prod_id) = 1
), chains AS (
    SELECT acct_prod_id, previous_id, acct_prod_id AS root_id, 0 AS depth,
        campaign_id AS root_campaign_id, startdate AS customer_since
    FROM linked WHERE previous_id IS NULL
    UNION ALL
    SELECT l.acct_prod_id, l.previous_id, root_id, depth + 1, root_campaign_id, customer_since
    FROM linked l JOIN chains c ON c.acct_prod_id = l.previous_id
)
SELECT * FROM chains
