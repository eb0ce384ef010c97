WITH later AS (SELECT * FROM $dated_snapshots WHERE right(snapshot_name, 14) > '20160531120000')
SELECT * EXCLUDE (snapshot_name) FROM later WHERE snapshot_name = (SELECT min(snapshot_name) FROM later)
UNION ALL
SELECT * FROM forecast WHERE NOT EXISTS (FROM later)
