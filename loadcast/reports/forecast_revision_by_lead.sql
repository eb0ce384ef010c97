WITH earlier AS (
    SELECT *,
        12 * (yr - try_cast(snapshot_name[19:22] AS INT)) + mo - try_cast(snapshot_name[23:24] AS INT) AS lead_months
    FROM $dated_snapshots
)
SELECT f.product, lead_months, count(*) AS n_pairs, sum(s.tot_usg) AS earlier_kwh, sum(f.tot_usg) AS current_kwh,
    sum(abs(s.tot_usg - f.tot_usg)) / nullif(sum(abs(f.tot_usg)), 0) AS revision_share
FROM earlier s JOIN forecast f USING (offercode, yr, mo)
WHERE s.tot_usg IS NOT NULL AND f.tot_usg IS NOT NULL AND lead_months >= 0
GROUP BY f.product, lead_months
