SELECT * FROM forecast_history
UNION ALL
SELECT * FROM (SELECT 'forecast_snapshot_20160627183000' AS snapshot_name, * FROM forecast) backup
ANTI JOIN forecast_history USING (snapshot_name)
