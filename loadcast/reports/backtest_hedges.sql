WITH replayed AS (
    SELECT u.state, 100 * b.yr + b.mo AS base_period, (m.months_ahead - b.months_ahead)::INT AS lead_months,
        c.row_id, c.dropdate < m.month_start AS has_dropped,
        greatest(0, least(lead_months, date_diff('month', start_month, m.month_start) - 1)) AS months_of_churn,
        kwh * pow(coalesce(h.scale, 1), months_of_churn)
            * CASE
                WHEN c.enddate <= c.startdate THEN 0
                WHEN m.month_start = start_month THEN s_pr
                WHEN m.month_start = date_trunc('month', c.enddate) THEN e_pr
                ELSE 1
            END AS hedged,
        kwh * CASE
            WHEN m.month_start > end_month OR effective_end <= c.startdate THEN 0
            WHEN m.month_start = start_month THEN s_pr
            WHEN m.month_start = end_month THEN e_pr
            ELSE 1
        END AS served
    FROM $dated_contracts c
    JOIN utilities u USING (ldc)
    JOIN campaigns k USING (campaign_id)
    JOIN $split_by_product_type o USING (offercode)
    LEFT JOIN hedge_ratios h USING (hrr_id, term, state)
    JOIN $calendar_months b ON c.date_added < b.month_start AND c.dropdate >= b.month_start
    JOIN $calendar_months m ON m.month_start >= b.month_start AND m.month_start BETWEEN start_month AND c.enddate
    JOIN usage_profile p ON p.row_id = c.row_id AND p.mo = m.mo
    WHERE k.muni_agg_hold = 0 AND o.pricing = 'fixed' AND m.months_ahead < 0
)
SELECT state, base_period, lead_months,
    count(DISTINCT row_id) AS n_contracts, count(DISTINCT row_id) FILTER (has_dropped) AS n_dropped,
    coalesce(sum(hedged), 0) AS hedged_kwh, coalesce(sum(served), 0) AS served_kwh,
    hedged_kwh / nullif(served_kwh, 0) AS hedge_cover
FROM replayed
GROUP BY state, base_period, lead_months
