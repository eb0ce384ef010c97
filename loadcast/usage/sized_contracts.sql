-- The dated contracts with their annual usage.
SELECT *,
    (SELECT coalesce(sum(kwh), 0) FROM usage_profile p WHERE p.row_id = c.row_id AND mo BETWEEN 1 AND 12) AS annual_kwh
FROM $dated_contracts c
