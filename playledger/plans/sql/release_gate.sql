-- uses: daily_reconciliation, stored_tables
WITH totals AS (
    SELECT feed,
           coalesce(sum(COLUMNS('raw|duplicates|deduplicated|accepted|quarantined')), 0)::BIGINT
           AS '\0'
    FROM unnest(['watch', 'search']) feeds(feed) LEFT JOIN daily_reconciliation USING (feed)
    GROUP BY feed
), checks AS (
    SELECT feed || '_raw_reconciles' AS check_name, raw AS expected,
           deduplicated + duplicates AS actual
    FROM totals
    UNION ALL
    SELECT feed || '_classification_reconciles', deduplicated, accepted + quarantined FROM totals
    UNION ALL
    SELECT table_name || '_nonempty', NULL, row_count FROM stored_tables
    WHERE NOT regexp_matches(table_name, '_(bronze|accepted|quarantined)')
), judged AS (
    SELECT *, coalesce(expected = actual, actual > 0) AS passed FROM checks
)
SELECT *, if(bool_and(passed) OVER (), 'PASS', 'FAIL') AS status FROM judged
