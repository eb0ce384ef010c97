SELECT load_zone, yr, mo, sum(pk_demand) AS pk_demand, sum(net_plc) AS net_plc, sum(cap_plc) AS cap_plc
FROM $prorated_usage p JOIN utilities USING (ldc)
WHERE load_zone IS NOT NULL
GROUP BY ALL
