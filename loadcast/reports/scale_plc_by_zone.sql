SELECT z.load_zone, yr, mo, net_plc, cap_plc, eff_period,
    coalesce(f.net_factor, 1) AS net_factor, coalesce(f.cap_factor, 1) AS cap_factor,
    net_plc * coalesce(f.net_factor, 1) AS scaled_net_plc, cap_plc * coalesce(f.cap_factor, 1) AS scaled_cap_plc
FROM $zone_peak_load z
LEFT JOIN plc_factors f
    ON f.load_zone = z.load_zone AND 100 * yr + mo >= eff_period AND 100 * yr + mo < eff_period + 100
    AND eff_period % 100 BETWEEN 1 AND 12
QUALIFY row_number() OVER (PARTITION BY z.load_zone, yr, mo ORDER BY eff_period DESC) = 1
