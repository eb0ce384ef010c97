WITH energy AS (
    SELECT state, yr, green_perc, coalesce(tot_usg, 0) / 1000 AS mwh
    FROM forecast LEFT JOIN utilities USING (ldc) LEFT JOIN offers USING (offercode)
)
SELECT state, yr, sum(mwh) AS total_mwh,
    sum(if(green_perc > 0, mwh * green_perc / 100, 0)) AS green_mwh,
    sum(if(green_perc IS NULL, mwh, 0)) AS unrated_mwh,
    green_mwh / nullif(total_mwh, 0) AS green_share
FROM energy
GROUP BY state, yr
