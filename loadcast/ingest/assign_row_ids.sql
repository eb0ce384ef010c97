SELECT acct_prod_id,
    (SELECT coalesce(max(row_id), 0) FROM contracts) + row_number() OVER (ORDER BY acct_prod_id) AS row_id
FROM $latest_pending p ANTI JOIN contracts USING (acct_prod_id)
