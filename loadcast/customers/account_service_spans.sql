-- A span opens at every start that no earlier contract reaches to within a day.
WITH terms AS $served_terms,
openings AS (
    SELECT DISTINCT ldc, account, startdate AS span_start
    FROM terms t
    WHERE NOT EXISTS (
        FROM terms e
        WHERE e.ldc = t.ldc AND e.account = t.account
            AND e.startdate < t.startdate AND t.startdate <= e.effective_end + INTERVAL 24 HOURS
    )
), spans AS (
    SELECT o.ldc, o.account, span_start, max(effective_end) AS span_end, count(*) AS n_contracts
    FROM terms t ASOF JOIN openings o ON o.ldc = t.ldc AND o.account = t.account AND t.startdate >= o.span_start
    GROUP BY ALL
)
SELECT ldc, account, (row_number() OVER timeline)::INT AS span_no, span_start, span_end, n_contracts,
    (span_start::DATE - lag(span_end::DATE) OVER timeline)::INT AS gap_days
FROM spans
WINDOW timeline AS (PARTITION BY ldc, account ORDER BY span_start)
