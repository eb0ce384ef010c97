WITH fresh AS $forecast_rows
SELECT * FROM forecast ANTI JOIN fresh USING (offercode, yr, mo)
UNION ALL
SELECT * FROM fresh ANTI JOIN forecast USING (offercode, yr, mo)
UNION ALL
SELECT fresh.* REPLACE (forecast.dropdate AS dropdate, forecast.campaign_code AS campaign_code)
FROM fresh JOIN forecast USING (offercode, yr, mo)
