WITH ingested AS $ingest_enrollments,
completed AS (WITH contracts AS (FROM ingested) FROM $completed_profile),
repaired AS (WITH contracts AS (FROM ingested), usage_profile AS (FROM completed) FROM $refresh_proration)
FROM (WITH contracts AS (FROM ingested), usage_profile AS (FROM repaired) FROM $refresh_forecast_full)
