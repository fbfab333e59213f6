-- uses: schema_drift_check, watch_csv_landing, search_csv_landing
WITH days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
           AS event_date
    FROM schema_drift_check
), judged AS (
    SELECT event_date,
           CASE WHEN count(DISTINCT feed) < 2 THEN 'missing_feed'
                WHEN NOT bool_and(compatible) THEN 'schema_mismatch'
                ELSE 'published' END AS status
    FROM days LEFT JOIN schema_drift_check USING (event_date)
    GROUP BY event_date
), outcomes AS (
    WITH watch_events AS (FROM watch_csv_landing), search_events AS (FROM search_csv_landing)
    FROM ${event_outcomes}
)
SELECT j.event_date, status,
       count(*) FILTER (feed = 'watch' AND rejection_reason IS NULL) AS views,
       count(*) FILTER (feed = 'search' AND rejection_reason IS NULL) AS searches,
       count(rejection_reason) AS quarantined
FROM judged j LEFT JOIN outcomes o ON j.event_date = o.event_date AND status = 'published'
GROUP BY ALL
