-- A run's offer months in the form of the published forecast.
SELECT o.deal_id, offercode, m.ldc, account, acct_name, rate_code, m.product,
    DATE '2012-06-30' AS startdate, enddate,
    0.70 * tot_usg / nullif(24 * pk_demand * day(last_day(make_date(yr, mo, 1))), 0) AS load_factor,
    yr, mo, 100 * yr + mo AS period, tot_usg, on_pk_usg, off_pk_usg, pk_demand, net_plc, cap_plc,
    DATE '2099-12-31' AS dropdate, campaign_code
FROM $build_offer_months m JOIN offers o USING (offercode)
