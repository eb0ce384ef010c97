-- The contracts with their effective end, their first and last month, and whether they are active.
SELECT *,
    CASE WHEN dropdate < enddate THEN dropdate WHEN dropdate >= enddate THEN enddate END AS effective_end,
    date_trunc('month', startdate)::DATE AS start_month,
    date_trunc('month', effective_end)::DATE AS end_month,
    startdate <= TIMESTAMP '2016-06-27 18:30:00' AND effective_end > TIMESTAMP '2016-06-27 18:30:00' AS is_active
FROM contracts
