WITH merged AS $upsert_contracts,
compared AS (
    SELECT m.acct_prod_id, m.campaign_id, c.row_id IS NULL AS is_new,
        concat_ws(',',
            if(m.ldc IS DISTINCT FROM c.ldc, 'ldc', NULL),
            if(m.campaign_id IS DISTINCT FROM c.campaign_id, 'campaign_id', NULL),
            if(m.campaign IS DISTINCT FROM c.campaign, 'campaign', NULL),
            if(m.offer IS DISTINCT FROM c.offer, 'offer', NULL),
            if(m.account IS DISTINCT FROM c.account, 'account', NULL),
            if(m.startdate IS DISTINCT FROM c.startdate, 'startdate', NULL),
            if(m.enddate IS DISTINCT FROM c.enddate, 'enddate', NULL),
            if(m.dropdate IS DISTINCT FROM c.dropdate, 'dropdate', NULL),
            if(m.hrr_id IS DISTINCT FROM c.hrr_id, 'hrr_id', NULL)
        ) AS differences
    FROM merged m LEFT JOIN contracts c USING (acct_prod_id)
    WHERE m.acct_prod_id IN (SELECT acct_prod_id FROM $latest_pending)
)
SELECT acct_prod_id,
    CASE WHEN is_new THEN 'insert' WHEN differences <> '' THEN 'update' ELSE 'unchanged' END AS change_type,
    if(is_new, '', differences) AS changed_columns,
    change_type = 'update'
        AND campaign_id NOT IN (SELECT campaign_id FROM merged WHERE recalc = 1) AS missed_by_refresh
FROM compared
