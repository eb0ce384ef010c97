WITH all_flagged AS (SELECT * REPLACE (1 AS recalc) FROM contracts)
FROM (WITH contracts AS (FROM all_flagged) FROM $refresh_forecast)
