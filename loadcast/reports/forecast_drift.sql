WITH snapshots AS $dated_snapshots,
versions AS (SELECT * FROM snapshots UNION ALL SELECT 'current', * FROM forecast),
steps AS (
    SELECT snapshot_name AS from_version, lead(snapshot_name, 1, 'current') OVER (ORDER BY snapshot_name) AS to_version
    FROM (SELECT DISTINCT snapshot_name FROM snapshots)
),
earlier AS (SELECT * FROM steps JOIN versions ON snapshot_name = from_version),
later AS (SELECT * FROM steps JOIN versions ON snapshot_name = to_version)
SELECT from_version, to_version, offercode,
    count(*) FILTER (e.snapshot_name IS NULL) AS n_added,
    count(*) FILTER (l.snapshot_name IS NULL) AS n_removed,
    count(*) FILTER (e.snapshot_name <> l.snapshot_name AND e.tot_usg IS DISTINCT FROM l.tot_usg) AS n_changed,
    sum(abs(coalesce(e.tot_usg, 0) - coalesce(l.tot_usg, 0))) AS moved_kwh
FROM earlier e FULL JOIN later l USING (from_version, to_version, offercode, yr, mo)
GROUP BY ALL
HAVING n_added + n_removed + n_changed > 0
