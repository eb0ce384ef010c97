SELECT acct_prod_id, campaign_id, offercode, k.muni_agg_hold IS DISTINCT FROM 0 AS on_hold, deal_id, product, green_perc
FROM contracts JOIN campaigns k USING (campaign_id) JOIN offers USING (offercode)
