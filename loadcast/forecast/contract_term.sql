SELECT acct_prod_id, auto_renew, term, round((enddate::DATE - startdate::DATE) / 30.5)::INT AS current_term,
    term IS DISTINCT FROM current_term AS is_stale
FROM contracts
