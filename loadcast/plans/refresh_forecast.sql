WITH fresh AS $forecast_rows
SELECT * FROM forecast ANTI JOIN fresh USING (offercode)
UNION ALL
SELECT * FROM fresh
