WITH served AS (
    SELECT row_id, ldc, moment::DATE AS service_day, month(moment) AS mo
    FROM $dated_contracts c
    JOIN generate_series(DATE '2016-06-01', DATE '2017-05-31', INTERVAL 1 DAY) AS days(moment)
        ON moment::DATE >= startdate::DATE AND moment::DATE < effective_end::DATE
)
SELECT ldc, service_day, count(DISTINCT row_id) AS n_contracts,
    coalesce(sum(net_plc), 0) AS net_plc, coalesce(sum(cap_plc), 0) AS cap_plc
FROM served LEFT JOIN usage_profile USING (row_id, mo)
GROUP BY ALL
