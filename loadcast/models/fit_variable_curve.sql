WITH observations AS (
    SELECT state, date_diff('month', month_start, dropdate::DATE) AS months_to_drop, unnest(range(7))::INT AS period
    FROM contracts JOIN utilities USING (ldc)
    JOIN $calendar_months m ON startdate <= month_start AND dropdate > month_start
    WHERE auto_renew = 1 AND state IS NOT NULL AND month_start <= DATE '2015-11-01'
)
SELECT state, period, count(*) AS n_observed, count(*) FILTER (months_to_drop > period) AS n_survived,
    n_survived / n_observed AS fitted_scale, scale AS current_scale
FROM observations LEFT JOIN variable_curve USING (state, period)
GROUP BY state, period, scale
