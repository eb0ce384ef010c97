-- Every profile row in every month of its contract, weighted by the share of the month that is served.
SELECT c.*, m.*,
    CASE
        WHEN effective_end <= startdate THEN 0
        WHEN month_start = start_month THEN s_pr
        WHEN month_start = end_month THEN e_pr
        ELSE 1
    END AS weight,
    weight * kwh AS tot_usg, weight * on_kwh AS on_pk_usg, weight * off_kwh AS off_pk_usg,
    weight * peak_demand AS pk_demand, weight * p.net_plc AS net_plc, weight * p.cap_plc AS cap_plc,
    greatest(0, least(months_ahead, date_diff('month', start_month, month_start) - 1)) AS months_of_churn
FROM $dated_contracts c
JOIN $calendar_months m ON month_start BETWEEN start_month AND end_month
JOIN usage_profile p ON p.row_id = c.row_id AND p.mo = m.mo
