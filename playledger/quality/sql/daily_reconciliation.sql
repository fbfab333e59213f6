-- uses: event_outcomes
WITH numbered AS (
    SELECT 'watch' AS feed, event_date,
           row_number() OVER (PARTITION BY event_date, event_id) AS nth FROM watch_events
    UNION ALL
    SELECT 'search', event_date,
           row_number() OVER (PARTITION BY event_date, search_id) FROM search_events
), arrived AS (
    SELECT feed, event_date, count(*) AS raw, count(*) FILTER (nth > 1) AS duplicates,
           count(*) FILTER (nth = 1) AS deduplicated
    FROM numbered GROUP BY ALL
), judged AS (
    SELECT feed, event_date, count(*) FILTER (rejection_reason IS NULL) AS accepted,
           count(rejection_reason) AS quarantined
    FROM event_outcomes GROUP BY ALL
)
SELECT *, raw = deduplicated + duplicates AND deduplicated = accepted + quarantined AS reconciles
FROM arrived JOIN judged USING (feed, event_date)
