SELECT acct_prod_id, campaign_id, c.recalc AS old_recalc,
    if(bool_or(c.recalc = 1) OVER (PARTITION BY campaign_id), 1, c.recalc) AS recalc
FROM contracts c
