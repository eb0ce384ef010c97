SELECT load_zone, date_provisioned::DATE AS feed_day, count(*) AS n_rows,
    count(*) FILTER (complete = 0) AS n_pending,
    count(*) FILTER (enddate = TIMESTAMP '2050-01-01') AS n_open_ended,
    count(*) FILTER (dropdate < enddate) AS n_drops
FROM enrollments LEFT JOIN utilities USING (ldc)
WHERE date_provisioned IS NOT NULL
GROUP BY ALL
