WITH readings AS $contract_readings,
gaps AS (
    SELECT * FROM (SELECT row_id, ldc, rate_code, unnest(range(1, 13))::INT AS mo FROM contracts)
    ANTI JOIN readings USING (row_id, mo)
),
by_rate AS (SELECT ldc, rate_code, mo, avg(kwh) AS kwh, count(*) AS n, 'rate' AS basis FROM readings GROUP BY ALL),
by_utility AS (SELECT ldc, mo, avg(kwh) AS kwh, count(*) AS n, 'utility' AS basis FROM readings GROUP BY ALL),
by_book AS (SELECT mo, avg(kwh) AS kwh, count(*) AS n, 'book' AS basis FROM readings GROUP BY ALL)
SELECT row_id, mo, coalesce(r.kwh, u.kwh, b.kwh) AS kwh, coalesce(r.basis, u.basis, b.basis, 'none') AS basis,
    coalesce(r.n, u.n, b.n, 0) AS n_readings
FROM gaps
LEFT JOIN by_rate r USING (ldc, rate_code, mo)
LEFT JOIN by_utility u USING (ldc, mo)
LEFT JOIN by_book b USING (mo)
