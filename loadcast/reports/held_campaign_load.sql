SELECT campaign_id, yr, mo, count(DISTINCT row_id) AS n_contracts, sum(tot_usg) AS tot_usg, sum(cap_plc) AS cap_plc
FROM $prorated_usage p JOIN campaigns k USING (campaign_id)
WHERE k.muni_agg_hold IS DISTINCT FROM 0 AND months_ahead >= 0
GROUP BY ALL
