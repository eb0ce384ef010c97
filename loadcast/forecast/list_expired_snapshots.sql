SELECT string_agg(DISTINCT snapshot_name, ',' ORDER BY snapshot_name) AS snapshot_names,
    count(DISTINCT snapshot_name) AS n_snapshots, count(*) AS n_rows
FROM $expired_rows
HAVING count(*) > 0
