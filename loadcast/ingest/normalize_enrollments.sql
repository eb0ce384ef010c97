-- December has every day of the month, so the rolling end needs no clamping here.
WITH marked AS (
    SELECT *, (enddate IS NOT DISTINCT FROM TIMESTAMP '2050-01-01')::INT AS auto_renew FROM enrollments
), cleaned AS (
    SELECT * REPLACE (
        replace(account, '''', '') AS account,
        coalesce(offer, '') AS offer,
        coalesce(muni_agg, 'None') AS muni_agg,
        if(auto_renew = 1, make_date(2016, 12, day(startdate))::TIMESTAMP, enddate) AS enddate
    )
    FROM marked
)
SELECT *, round((enddate::DATE - startdate::DATE) / 30.5)::INT AS term FROM cleaned
