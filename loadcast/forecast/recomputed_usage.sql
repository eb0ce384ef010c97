-- The prorated usage that an incremental run covers, with each contract's offer and monthly retention.
SELECT p.*, k.offercode, coalesce(h.scale, 1) AS retention
FROM $prorated_usage p
JOIN utilities u USING (ldc)
JOIN campaigns k USING (campaign_id)
LEFT JOIN hedge_ratios h USING (hrr_id, term, state)
WHERE k.muni_agg_hold = 0
    AND k.offercode IN (SELECT offercode FROM offers)
    AND p.campaign_id IN (SELECT campaign_id FROM contracts WHERE recalc = 1)
