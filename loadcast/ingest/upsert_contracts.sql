WITH fed AS (
    SELECT p.*, r.campaign_id, h.hrr_id
    FROM $prepare_enrollments p
    JOIN $resolve_campaign r USING (acct_prod_id)
    JOIN $assign_hedge_version h USING (acct_prod_id)
)
SELECT * FROM contracts ANTI JOIN fed USING (acct_prod_id)
UNION ALL BY NAME
SELECT c.* REPLACE (
    f.ldc AS ldc, f.campaign_id AS campaign_id, f.campaign AS campaign, f.offer AS offer, f.account AS account,
    f.startdate AS startdate, f.dropdate AS dropdate, f.hrr_id AS hrr_id,
    if(c.auto_renew = 1 AND f.auto_renew = 0, c.enddate, f.enddate) AS enddate,
    TIMESTAMP '2016-06-27 18:30:00' AS date_modified
)
FROM contracts c JOIN fed f USING (acct_prod_id)
UNION ALL BY NAME
SELECT *, 1 AS recalc, 1 AS is_current, 0 AS muni_agg_hold, TIMESTAMP '2099-12-31' AS date_dropped,
    TIMESTAMP '2016-06-27 18:30:00' AS date_added, TIMESTAMP '2016-06-27 18:30:00' AS date_modified
FROM fed JOIN $assign_row_ids ids USING (acct_prod_id)
