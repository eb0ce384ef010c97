WITH rungs AS (
    SELECT load_zone, strftime(effective_end, '%Y%m')::INT AS end_period,
        count(*) AS n_ending, sum(annual_kwh) AS ending_kwh
    FROM $sized_contracts c LEFT JOIN utilities USING (ldc)
    WHERE is_active AND auto_renew = 0
    GROUP BY ALL
)
SELECT r.*, coalesce(sum(later.n_ending), 0)::BIGINT AS n_remaining, coalesce(sum(later.ending_kwh), 0) AS remaining_kwh
FROM rungs r
LEFT JOIN rungs later ON later.load_zone IS NOT DISTINCT FROM r.load_zone AND later.end_period > r.end_period
GROUP BY ALL
