WITH deals AS (
    SELECT campaign, coalesce(offer, '') AS offer, zone, list(campaign_id ORDER BY campaign_id) AS ids,
        count(DISTINCT [offercode]) > 1 AS offers_differ
    FROM campaigns
    WHERE campaign IS NOT NULL AND zone IS NOT NULL
    GROUP BY ALL
)
SELECT campaign, offer, zone, len(ids) AS n_campaigns, ids[1] AS chosen_campaign_id, offers_differ,
    (SELECT count(*) FROM contracts WHERE list_contains(ids[2:], campaign_id)) AS n_contracts_elsewhere
FROM deals
WHERE len(ids) > 1
