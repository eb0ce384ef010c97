SELECT campaign, offer, load_zone, count(*) AS n_contracts, sum(annual_kwh) AS annual_kwh, min(startdate) AS first_start
FROM $sized_contracts c LEFT JOIN utilities USING (ldc)
WHERE effective_end > startdate AND effective_end > TIMESTAMP '2016-06-27 18:30:00'
    AND campaign_id NOT IN (SELECT campaign_id FROM campaigns)
GROUP BY ALL
