SELECT ldc, yr, mo, count(*) AS n_contracts,
    sum(pow(coalesce(scale, 1), greatest(0, least(months_ahead, date_diff('month', start_month, month_start) - 1))))
        AS expected_contracts
FROM $dated_contracts c
JOIN utilities USING (ldc)
LEFT JOIN hedge_ratios USING (hrr_id, state, term)
JOIN $calendar_months m ON month_start BETWEEN start_month AND end_month
WHERE auto_renew = 0 AND effective_end > startdate AND months_ahead >= 0
GROUP BY ALL
