-- The profile, and its peers' means for each month that a contract has no row for.
WITH gaps AS (
    SELECT * FROM (SELECT row_id, ldc, rate_code, unnest(range(1, 13))::INT AS mo FROM contracts)
    ANTI JOIN usage_profile USING (row_id, mo)
), peers AS (
    SELECT mo, ldc, rate_code, grouping(ldc, rate_code) AS width,
        avg(kwh) AS kwh, avg(on_kwh) AS on_kwh, avg(off_kwh) AS off_kwh,
        avg(peak_demand) AS peak_demand, avg(net_plc) AS net_plc, avg(cap_plc) AS cap_plc
    FROM $contract_readings
    GROUP BY mo, ROLLUP (ldc, rate_code)
)
FROM usage_profile
UNION ALL
SELECT row_id, g.mo, kwh, on_kwh, off_kwh, peak_demand, net_plc, cap_plc, NULL, NULL
FROM gaps g JOIN peers p
    ON p.mo = g.mo AND (width = 3 OR p.ldc = g.ldc AND (width = 1 OR p.rate_code = g.rate_code))
QUALIFY row_number() OVER (PARTITION BY row_id, g.mo ORDER BY width) = 1
