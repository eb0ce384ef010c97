SELECT acct_no, coalesce(e.ldc_id, a.ldc_id) AS ldc_id,
    CASE WHEN a.acct_no IS NULL THEN 'inserted' WHEN e.acct_no IS NULL THEN 'kept' ELSE 'refreshed' END AS origin
FROM accounts a FULL JOIN $enrolled_accounts e USING (acct_no)
