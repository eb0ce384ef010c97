SELECT acct_prod_id, row_id, campaign_id, account, enddate, auto_renew, recalc, ldc_id
FROM $ingest_enrollments c LEFT JOIN $upsert_accounts a ON a.acct_no = c.account
