WITH members AS (
    SELECT offercode, campaign_id, annual_kwh, bool_or(recalc = 1) OVER (PARTITION BY campaign_id) AS flagged
    FROM $sized_contracts c JOIN campaigns k USING (campaign_id) JOIN offers USING (offercode)
    WHERE k.muni_agg_hold = 0
)
SELECT offercode,
    count(DISTINCT campaign_id) FILTER (flagged) AS n_flagged,
    count(DISTINCT campaign_id) FILTER (NOT flagged) AS n_clean,
    count(*) AS n_contracts, count(*) FILTER (NOT flagged) AS n_left_out,
    sum(annual_kwh) FILTER (NOT flagged) AS left_out_kwh
FROM members
GROUP BY offercode
HAVING count(DISTINCT flagged) = 2
