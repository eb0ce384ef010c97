SELECT ldc, load_profile, mo, count(*) AS n_readings, avg(kwh) AS mean_kwh, stddev_samp(kwh) AS stddev_kwh,
    avg(kwh) / nullif(avg(avg(kwh)) OVER (PARTITION BY ldc, load_profile), 0) AS seasonal_index,
    sum(on_kwh) / nullif(sum(kwh) FILTER (on_kwh IS NOT NULL), 0) AS on_peak_share
FROM $contract_readings
GROUP BY ldc, load_profile, mo
