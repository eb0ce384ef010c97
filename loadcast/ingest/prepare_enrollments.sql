WITH winners AS $latest_pending
SELECT * EXCLUDE (complete, load_zone)
FROM (WITH enrollments AS (FROM winners) FROM $normalize_enrollments)
