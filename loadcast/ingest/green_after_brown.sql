WITH terms AS (
    SELECT account, green_perc, effective_end
    FROM $dated_contracts c JOIN campaigns USING (campaign_id) JOIN offers USING (offercode)
    WHERE auto_renew = 0 AND account IS NOT NULL
), green AS (
    SELECT account, max(effective_end) AS green_end FROM terms WHERE green_perc > 0 GROUP BY account
), brown AS (
    SELECT account, max(effective_end) AS brown_end FROM terms WHERE green_perc = 0 GROUP BY account
)
SELECT green.account, green_end, brown_end,
    CASE
        WHEN brown.account IS NULL THEN 'green_only'
        WHEN brown_end IS NULL OR brown_end < green_end THEN 'eligible'
        ELSE 'brown_last'
    END AS status
FROM green LEFT JOIN brown ON brown.account = green.account
WHERE green_end IS NOT NULL
