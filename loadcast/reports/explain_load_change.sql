WITH ingested AS $ingest_enrollments,
causes AS (
    SELECT acct_prod_id,
        CASE
            WHEN s.row_id IS NULL THEN 'new'
            WHEN s.campaign_id IS DISTINCT FROM i.campaign_id THEN 'campaign'
            WHEN s.dropdate IS DISTINCT FROM i.dropdate THEN 'drop'
            WHEN s.startdate IS DISTINCT FROM i.startdate OR s.enddate IS DISTINCT FROM i.enddate THEN 'dates'
            WHEN s.ldc IS DISTINCT FROM i.ldc THEN 'utility'
            WHEN s.hrr_id IS DISTINCT FROM i.hrr_id THEN 'hedge_version'
            ELSE 'unchanged'
        END AS cause
    FROM ingested i LEFT JOIN contracts s USING (acct_prod_id)
), sides AS (
    SELECT *, false AS is_after FROM $coming_contract_load
    UNION ALL
    SELECT *, true FROM (WITH contracts AS (FROM ingested) FROM $coming_contract_load)
)
SELECT offercode, yr, mo, cause, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
    coalesce(sum(kwh) FILTER (NOT is_after), 0) AS before_kwh, coalesce(sum(kwh) FILTER (is_after), 0) AS after_kwh
FROM sides JOIN causes USING (acct_prod_id)
GROUP BY ALL
