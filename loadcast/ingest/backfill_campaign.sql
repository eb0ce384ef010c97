SELECT acct_prod_id, c.campaign_id AS old_campaign_id,
    coalesce((
        SELECT min(k.campaign_id) FROM campaigns k
        WHERE c.campaign_id = -1 AND k.campaign = c.campaign AND k.offer = c.offer
    ), c.campaign_id) AS campaign_id
FROM contracts c
