WITH centred AS (
    SELECT row_id, mo, ldc, rate_code, kwh, median(kwh) OVER (PARTITION BY ldc, rate_code, mo) AS median_kwh
    FROM $contract_readings
), spread AS (
    SELECT *, median(abs(kwh - median_kwh)) OVER (PARTITION BY ldc, rate_code, mo) AS mad_kwh FROM centred
)
SELECT *, (kwh - median_kwh) / mad_kwh AS score FROM spread WHERE mad_kwh > 0 AND abs(kwh - median_kwh) > 8 * mad_kwh
