SELECT row_id, mo, sum(kwh) AS kwh, sum(on_kwh) AS on_kwh, sum(off_kwh) AS off_kwh, sum(peak_demand) AS peak_demand,
    sum(net_plc) AS net_plc, sum(cap_plc) AS cap_plc, s_pr, e_pr
FROM usage_profile
WHERE row_id IS NOT NULL AND mo BETWEEN 1 AND 12
GROUP BY ALL
