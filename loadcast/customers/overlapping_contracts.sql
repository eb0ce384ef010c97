WITH terms AS $served_terms
SELECT a.acct_prod_id, ldc, account, a.startdate, a.effective_end, count(*) AS n_overlaps
FROM terms a JOIN terms b USING (ldc, account)
WHERE a.row_id <> b.row_id AND a.startdate < b.effective_end AND b.startdate < a.effective_end
GROUP BY ALL
