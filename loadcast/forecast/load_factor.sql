SELECT offercode, yr, mo, load_factor,
    0.70 * tot_usg / nullif(24 * pk_demand * day(last_day(make_date(yr, mo, 1))), 0) AS implied_load_factor
FROM forecast
