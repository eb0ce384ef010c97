SELECT acct_prod_id, e.ldc, account, date_provisioned,
    concat_ws(',',
        if(acct_prod_id IS NULL, 'no_id', NULL),
        if(u.ldc IS NULL, 'unknown_utility', NULL),
        if(regexp_full_match(coalesce(account, ''), '['' ]*'), 'no_account', NULL),
        if(campaign IS NULL, 'no_campaign', NULL),
        if(startdate IS NULL OR enddate IS NULL OR dropdate IS NULL OR date_provisioned IS NULL, 'missing_date', NULL),
        if(enddate <= startdate, 'empty_term', NULL),
        if(dropdate <= startdate, 'dropped_before_start', NULL)
    ) AS problems,
    CASE
        WHEN acct_prod_id IS NULL OR u.ldc IS NULL THEN 'rejected'
        WHEN problems <> '' THEN 'warned'
        ELSE 'clean'
    END AS verdict
FROM enrollments e LEFT JOIN utilities u ON u.ldc = e.ldc
WHERE complete = 0
