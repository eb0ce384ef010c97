SELECT offercode, mo, count(*) AS n_readings, sum(kwh) AS kwh, sum(on_kwh) AS on_kwh, sum(peak_demand) AS peak_demand
FROM usage_profile JOIN $dated_contracts c USING (row_id) JOIN campaigns k USING (campaign_id)
WHERE is_active AND k.muni_agg_hold = 0 AND offercode IS NOT NULL AND mo BETWEEN 1 AND 12
GROUP BY ALL
