WITH shares AS (
    SELECT row_id,
        if(start_month = end_month, greatest(effective_end::DATE - startdate::DATE, 0), NULL) AS days_in_between,
        coalesce(days_in_between, last_day(start_month) - startdate::DATE + 1)
            / day(last_day(start_month)) AS first_share,
        coalesce(days_in_between, effective_end::DATE - end_month) / day(last_day(end_month)) AS last_share
    FROM $dated_contracts
)
SELECT p.* REPLACE (coalesce(first_share, s_pr) AS s_pr, coalesce(last_share, e_pr) AS e_pr)
FROM usage_profile p LEFT JOIN shares USING (row_id)
