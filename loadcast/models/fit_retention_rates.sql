WITH exposed AS (
    SELECT *, least(effective_end::DATE, DATE '2016-06-27') - startdate::DATE AS n_days
    FROM $dated_contracts c JOIN utilities USING (ldc)
    WHERE auto_renew = 0 AND term IS NOT NULL AND effective_end IS NOT NULL AND state IS NOT NULL
)
SELECT state, term, count(*) AS n_contracts,
    count(*) FILTER (dropdate < enddate AND dropdate <= TIMESTAMP '2016-06-27 18:30:00') AS n_drops,
    sum(n_days) / 30.5 AS exposure_months, exp(-n_drops / exposure_months) AS scale
FROM exposed
WHERE n_days > 0
GROUP BY state, term
