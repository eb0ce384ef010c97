WITH sized AS (
    SELECT load_zone, account, count(*) AS n_contracts, sum(annual_kwh) AS annual_kwh
    FROM $sized_contracts c JOIN utilities USING (ldc)
    WHERE is_active AND account IS NOT NULL AND load_zone IS NOT NULL
    GROUP BY ALL
)
SELECT load_zone, (row_number() OVER (PARTITION BY load_zone ORDER BY annual_kwh DESC, account))::INT AS place,
    account, n_contracts, annual_kwh,
    annual_kwh / nullif(sum(annual_kwh) OVER (PARTITION BY load_zone), 0) AS zone_share
FROM sized
QUALIFY place <= 10
