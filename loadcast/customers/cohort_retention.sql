WITH aged AS (
    SELECT *, unnest(range(date_diff('month', start_month, DATE '2016-06-01')))::INT AS age_months
    FROM $dated_contracts
    WHERE auto_renew = 0 AND effective_end > startdate
)
SELECT strftime(startdate, '%Y%m')::INT AS start_period, term, age_months, count(*) AS n_started,
    count(*) FILTER (end_month > start_month + to_months(age_months)) AS n_retained,
    n_retained / n_started AS retained_share
FROM aged
GROUP BY start_period, term, age_months
