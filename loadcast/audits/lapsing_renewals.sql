SELECT acct_prod_id, ldc, enddate, date_diff('month', enddate, TIMESTAMP '2016-12-01')::INT AS months_behind,
    enddate <= TIMESTAMP '2016-06-27 18:30:00' AS lapsed
FROM contracts c
WHERE auto_renew = 1 AND dropdate > TIMESTAMP '2016-06-27 18:30:00' AND enddate < TIMESTAMP '2016-12-01'
    AND NOT EXISTS (
        FROM enrollments e JOIN utilities u ON u.ldc = e.ldc
        WHERE e.acct_prod_id = c.acct_prod_id AND e.complete = 0 AND e.enddate = TIMESTAMP '2050-01-01'
    )
