SELECT account AS acct_no, max(ldc_id) AS ldc_id
FROM $active_enrollments e JOIN utilities USING (ldc)
WHERE account IS NOT NULL AND ldc_id IS NOT NULL
GROUP BY account
