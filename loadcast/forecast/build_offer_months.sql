SELECT h.offercode, o.ldc, k.campaign || '20160627183000' AS account, 'Residential' AS acct_name, c.rate_code,
    o.product, DATE '2012-07-01' AS startdate, DATE '2099-12-31' AS enddate, yr, mo,
    tot_usg, on_pk_usg, off_pk_usg, pk_demand, net_plc, cap_plc,
    c.dropdate::DATE AS dropdate, k.campaign AS campaign_code
FROM $hedged_load h
JOIN offers o USING (offercode)
JOIN contracts c USING (acct_prod_id)
JOIN campaigns k USING (campaign_id)
