WITH ingested AS $ingest_enrollments
FROM (WITH contracts AS (FROM ingested) FROM $refresh_forecast)
