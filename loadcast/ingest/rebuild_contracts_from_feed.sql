-- A true replay: each step applies one more day's row to the state that the day before left.
WITH RECURSIVE winners AS (
    SELECT *, date_provisioned::DATE AS feed_day, enddate IS NOT DISTINCT FROM TIMESTAMP '2050-01-01' AS is_open
    FROM enrollments SEMI JOIN utilities USING (ldc)
    WHERE acct_prod_id IS NOT NULL AND date_provisioned IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY acct_prod_id, date_provisioned::DATE
        ORDER BY date_provisioned DESC, ldc DESC, account DESC NULLS LAST, campaign DESC NULLS LAST,
            offer DESC NULLS LAST, muni_agg DESC NULLS LAST, startdate DESC NULLS LAST, enddate DESC NULLS LAST,
            dropdate DESC NULLS LAST
    ) = 1
), steps AS (
    SELECT acct_prod_id, feed_day, is_open, ldc, replace(account, '''', '') AS account, startdate, dropdate,
        if(is_open, startdate::DATE + to_months(date_diff('month', startdate::DATE, feed_day)::INT + 6), enddate)
            AS row_end,
        row_number() OVER (PARTITION BY acct_prod_id ORDER BY feed_day) AS step
    FROM winners
), replay AS (
    SELECT acct_prod_id, ldc, account, startdate, row_end AS enddate, dropdate, is_open::INT AS auto_renew,
        round((row_end::DATE - startdate::DATE) / 30.5)::INT AS term, feed_day AS first_day, feed_day AS last_day, step
    FROM steps WHERE step = 1
    UNION ALL
    SELECT s.acct_prod_id, s.ldc, s.account, s.startdate,
        if(r.auto_renew = 1 AND NOT s.is_open, r.enddate, s.row_end),
        s.dropdate, r.auto_renew, r.term, r.first_day, s.feed_day, s.step
    FROM replay r JOIN steps s ON s.acct_prod_id = r.acct_prod_id AND s.step = r.step + 1
)
SELECT * EXCLUDE (step) FROM replay QUALIFY step = max(step) OVER (PARTITION BY acct_prod_id)
