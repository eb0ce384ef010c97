WITH all_flagged AS (SELECT * REPLACE (1 AS recalc) FROM contracts),
scenarios AS (
    WITH contracts AS (FROM all_flagged)
    SELECT * EXCLUDE (ldc), unnest([0, 50, 100, 200]) AS churn_percent FROM $recomputed_usage
), decayed AS (
    SELECT *, pow(greatest(0, 1 - (1 - retention) * churn_percent / 100), months_of_churn) AS factor FROM scenarios
)
SELECT churn_percent, state, yr, mo,
    sum(factor * tot_usg) AS tot_usg, sum(factor * on_pk_usg) AS on_pk_usg, sum(factor * off_pk_usg) AS off_pk_usg
FROM decayed JOIN $split_by_product_type o USING (offercode) JOIN utilities USING (ldc)
WHERE pricing = 'fixed' AND months_ahead >= 0
GROUP BY ALL
