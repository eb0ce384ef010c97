WITH enrolled AS $enrolled_accounts
SELECT * FROM accounts ANTI JOIN enrolled USING (acct_no)
UNION ALL
SELECT * FROM enrolled
