WITH profiles AS (
    SELECT row_id, count(*) AS n_rows, count(*) - count(DISTINCT p) AS n_repeats,
        count(*) FILTER (mo IS NULL OR mo < 1 OR mo > 12) AS n_bad_month,
        count(*) FILTER (kwh + on_kwh + off_kwh + peak_demand + net_plc + cap_plc + s_pr + e_pr IS NULL)
            AS n_incomplete,
        count(*) FILTER (abs(kwh - (on_kwh + off_kwh)) > 0.5) AS n_unbalanced,
        list(DISTINCT mo) AS present
    FROM usage_profile p
    WHERE row_id IS NOT NULL
    GROUP BY row_id
)
SELECT row_id, c.row_id IS NOT NULL AS has_contract, coalesce(n_rows, 0) AS n_rows, coalesce(n_repeats, 0) AS n_repeats,
    coalesce(n_bad_month, 0) AS n_bad_month, coalesce(n_incomplete, 0) AS n_incomplete,
    coalesce(n_unbalanced, 0) AS n_unbalanced,
    coalesce(array_to_string([mo FOR mo IN range(1, 13) IF NOT list_contains(coalesce(present, []), mo)], ','), '')
        AS missing_months
FROM contracts c FULL JOIN profiles USING (row_id)
