WITH coming AS (
    SELECT * FROM forecast LEFT JOIN utilities USING (ldc) WHERE 100 * yr + mo >= 201606
), at_every_grain AS (
    SELECT 'zone' AS grain, * FROM coming
    UNION ALL
    SELECT 'rto', * REPLACE (NULL AS load_zone) FROM coming
    UNION ALL
    SELECT 'total', * REPLACE (NULL AS load_zone, NULL AS rto) FROM coming
)
SELECT grain, rto, load_zone, yr, mo, count(*) AS n_offers,
    sum(tot_usg) / 1000 AS total_mwh, sum(on_pk_usg) / 1000 AS on_peak_mwh,
    sum(off_pk_usg) / 1000 AS off_peak_mwh, sum(cap_plc) / 1000 AS capacity_mw
FROM at_every_grain
GROUP BY ALL
