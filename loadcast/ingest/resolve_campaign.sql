WITH pending AS (
    SELECT *,
        enddate IS NOT DISTINCT FROM TIMESTAMP '2050-01-01'
            OR acct_prod_id IN (SELECT acct_prod_id FROM contracts WHERE auto_renew = 1) AS renewing
    FROM $latest_pending
)
SELECT acct_prod_id, load_zone, renewing,
    coalesce((
        SELECT min(k.campaign_id) FROM campaigns k
        WHERE k.zone = p.load_zone
            AND k.campaign = if(p.renewing, 'FPAI-V', p.campaign)
            AND coalesce(k.offer, '') = if(p.renewing, 'FPAI-V', coalesce(p.offer, ''))
    ), -1) AS campaign_id
FROM pending p
