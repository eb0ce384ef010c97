-- The counts that the sketches estimate.
SELECT load_zone, yr, mo,
    count(DISTINCT account) FILTER (end_month >= month_start) AS month_accounts,
    count(DISTINCT account) AS year_accounts
FROM $served_terms t
JOIN utilities USING (ldc)
JOIN $calendar_months m ON month_start BETWEEN start_month AND end_month + INTERVAL 11 MONTHS
WHERE load_zone IS NOT NULL AND months_ahead <= 0
GROUP BY ALL
HAVING month_accounts > 0
