SELECT c.acct_prod_id, c.campaign_id AS old_campaign_id,
    CASE
        WHEN g.status = 'eligible' AND c.auto_renew = 1 AND c.startdate >= g.green_end AND c.startdate <> c.enddate
            THEN coalesce(target.campaign_id, c.campaign_id)
        ELSE c.campaign_id
    END AS campaign_id
FROM contracts c
LEFT JOIN $green_after_brown g USING (account)
LEFT JOIN utilities USING (ldc)
LEFT JOIN $green_campaign_by_zone target USING (load_zone)
