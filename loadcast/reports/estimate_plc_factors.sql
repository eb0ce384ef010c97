SELECT load_zone, 100 * (yr + 1) + 6 AS eff_period,
    pk_demand / nullif(net_plc, 0) AS net_factor, pk_demand / nullif(cap_plc, 0) AS cap_factor
FROM $zone_peak_load
WHERE mo BETWEEN 6 AND 9 AND pk_demand > 0
QUALIFY row_number() OVER (PARTITION BY load_zone, yr ORDER BY pk_demand DESC, mo DESC) = 1
