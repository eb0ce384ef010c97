WITH all_flagged AS (SELECT * REPLACE (1 AS recalc) FROM contracts),
expected AS (WITH contracts AS (FROM all_flagged) FROM $hedged_load)
SELECT offercode, yr, mo, p.tot_usg AS published_kwh, e.tot_usg AS expected_kwh,
    CASE
        WHEN p.offercode IS NULL THEN 'unpublished'
        WHEN e.offercode IS NULL THEN 'orphaned'
        WHEN p.tot_usg IS NULL AND e.tot_usg IS NULL THEN 'agrees'
        WHEN abs(p.tot_usg - e.tot_usg) <= 0.01 * abs(e.tot_usg) THEN 'agrees'
        ELSE 'differs'
    END AS status
FROM forecast p FULL JOIN expected e USING (offercode, yr, mo)
WHERE 100 * yr + mo >= 201606
