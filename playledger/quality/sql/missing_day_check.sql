-- uses: csv_lines
WITH arrived AS (
    SELECT 'watch' AS feed, event_date, true AS typed, NULL AS file_name FROM watch_events
    UNION ALL SELECT 'search', event_date, true, NULL FROM search_events
    UNION ALL SELECT feed, event_date, NULL, file_name FROM csv_lines
), days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
           AS event_date
    FROM arrived
), expected AS (
    SELECT unnest(['watch', 'search']) AS feed, event_date FROM days
)
SELECT feed, event_date, count(typed) AS typed_rows, count(DISTINCT file_name) AS csv_files,
       typed_rows = 0 AND csv_files = 0 AS missing
FROM expected LEFT JOIN arrived USING (feed, event_date)
GROUP BY feed, event_date
