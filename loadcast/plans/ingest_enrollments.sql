-- Each step reads the step before under the name "contracts".
WITH merged AS $upsert_contracts,
resolved AS (
    WITH contracts AS (FROM merged)
    SELECT c.* REPLACE (moved.campaign_id AS campaign_id)
    FROM contracts c JOIN $backfill_campaign moved USING (acct_prod_id)
)
FROM (
    WITH contracts AS (FROM resolved)
    SELECT c.* REPLACE (moved.campaign_id AS campaign_id)
    FROM contracts c JOIN $green_rollover moved USING (acct_prod_id)
)
