WITH in_service AS (
    SELECT account, max(ldc_id) AS expected_ldc_id
    FROM $dated_contracts c LEFT JOIN utilities USING (ldc)
    WHERE is_active AND account IS NOT NULL
    GROUP BY account
)
SELECT account, expected_ldc_id, count(acct_no) AS n_entries,
    CASE
        WHEN n_entries = 0 THEN 'unregistered'
        WHEN n_entries > 1 THEN 'duplicate'
        WHEN bool_or(acct_no <> account) THEN 'apostrophe'
        WHEN bool_or(ldc_id IS DISTINCT FROM expected_ldc_id) THEN 'wrong_utility'
        ELSE 'ok'
    END AS status
FROM in_service LEFT JOIN accounts ON replace(acct_no, '''', '') = replace(account, '''', '')
GROUP BY account, expected_ldc_id
