WITH links(source_column, held, known) AS (
    VALUES
    ('enrollments.ldc', (SELECT list(ldc) FROM enrollments), (SELECT list(ldc) FROM utilities)),
    ('contracts.ldc', (SELECT list(ldc) FROM contracts), (SELECT list(ldc) FROM utilities)),
    ('offers.ldc', (SELECT list(ldc) FROM offers), (SELECT list(ldc) FROM utilities)),
    ('accounts.ldc_id', (SELECT list(ldc_id::TEXT) FROM accounts), (SELECT list(ldc_id::TEXT) FROM utilities)),
    ('contracts.campaign_id',
        (SELECT list(campaign_id::TEXT) FROM contracts), (SELECT list(campaign_id::TEXT) FROM campaigns)),
    ('contracts.hrr_id', (SELECT list(hrr_id::TEXT) FROM contracts), (SELECT list(hrr_id::TEXT) FROM hedge_ratios)),
    ('contracts.row_id', (SELECT list(row_id::TEXT) FROM contracts), (SELECT list(row_id::TEXT) FROM usage_profile)),
    ('usage_profile.row_id',
        (SELECT list(row_id::TEXT) FROM usage_profile), (SELECT list(row_id::TEXT) FROM contracts)),
    ('campaigns.offercode', (SELECT list(offercode) FROM campaigns), (SELECT list(offercode) FROM offers)),
    ('forecast.offercode', (SELECT list(offercode) FROM forecast), (SELECT list(offercode) FROM offers))
), dangling AS (
    SELECT source_column, count(*) AS n, count(DISTINCT item) AS n_values
    FROM (SELECT source_column, unnest(held) AS item FROM links)
    ANTI JOIN (SELECT source_column, unnest(known) AS item FROM links) USING (source_column, item)
    WHERE item IS NOT NULL
    GROUP BY source_column
)
SELECT source_column, coalesce(len(held), 0) AS n_rows, coalesce(len(held) - list_count(held), 0) AS n_null,
    coalesce(n, 0) AS n_dangling, coalesce(n_values, 0) AS n_dangling_values
FROM links LEFT JOIN dangling USING (source_column)
