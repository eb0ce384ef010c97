WITH RECURSIVE observed AS (
    SELECT ldc, account, month_start,
        CASE
            WHEN bool_or(startdate <= month_start AND effective_end > month_start AND auto_renew <> 1) THEN 'term'
            WHEN bool_or(startdate <= month_start AND effective_end > month_start) THEN 'renewal'
            ELSE 'none'
        END AS status
    FROM $dated_contracts c JOIN $calendar_months m ON months_ahead BETWEEN -12 AND 0
    WHERE account IS NOT NULL
    GROUP BY ldc, account, month_start
), moves AS (
    SELECT ldc, status, lead(status) OVER (PARTITION BY ldc, account ORDER BY month_start) AS next_status
    FROM observed
    QUALIFY next_status IS NOT NULL
), statuses AS (
    SELECT ldc, unnest(['term', 'renewal', 'none']) AS status FROM (SELECT DISTINCT ldc FROM observed)
), rates AS (
    SELECT ldc, status, target, coalesce(avg((next_status = target)::INT), (status = target)::INT) AS share
    FROM (SELECT *, unnest(['term', 'renewal', 'none']) AS target FROM statuses) LEFT JOIN moves USING (ldc, status)
    GROUP BY ldc, status, target
), projected AS (
    SELECT ldc, 0 AS months_ahead, status,
        (count(*) FILTER (month_start = DATE '2016-06-01'))::DOUBLE AS expected_accounts
    FROM statuses LEFT JOIN observed USING (ldc, status)
    GROUP BY ldc, status
    UNION ALL
    SELECT ldc, months_ahead + 1, target, sum(expected_accounts * share)
    FROM projected JOIN rates USING (ldc, status)
    WHERE months_ahead < 24
    GROUP BY ALL
)
SELECT * FROM projected
