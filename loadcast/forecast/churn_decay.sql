SELECT acct_prod_id, yr, mo, coalesce(scale, 1) AS retention,
    pow(retention, greatest(0, least(months_ahead, date_diff('month', start_month, month_start) - 1))) AS hedge_scale
FROM $dated_contracts c
JOIN utilities USING (ldc)
LEFT JOIN hedge_ratios USING (hrr_id, state, term)
JOIN $calendar_months m ON month_start BETWEEN start_month AND end_month
WHERE months_ahead >= 0
