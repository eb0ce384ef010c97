SELECT snapshot_name AS version_name, offercode, count(*) AS n_months, sum(tot_usg) AS tot_usg
FROM (SELECT * FROM $rotate_forecast_snapshots UNION ALL SELECT 'current', * FROM $refresh_forecast)
GROUP BY ALL
