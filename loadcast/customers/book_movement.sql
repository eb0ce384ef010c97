SELECT ldc, yr, mo,
    count(*) FILTER (start_month < month_start AND end_month >= month_start) AS n_opening,
    count(*) FILTER (start_month = month_start) AS n_starts,
    count(*) FILTER (end_month = month_start AND dropdate < enddate) AS n_drops,
    count(*) FILTER (end_month = month_start AND dropdate >= enddate) AS n_expiries,
    n_opening + n_starts - n_drops - n_expiries AS n_closing,
    n_drops / nullif(n_opening, 0) AS churn_rate
FROM $dated_contracts c JOIN $calendar_months m ON months_ahead <= 0
WHERE effective_end > startdate
GROUP BY ldc, yr, mo
