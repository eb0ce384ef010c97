SELECT load_zone, min(campaign_id) AS campaign_id
FROM campaigns JOIN offers USING (offercode) JOIN utilities USING (ldc) JOIN products USING (rto, product)
WHERE green_perc > 0 AND e_type = 5 AND load_zone IS NOT NULL
GROUP BY load_zone
