-- uses: watch_accepted, search_accepted
SELECT *, 'missing_required_field' AS rejection_reason
FROM (
    SELECT 'watch' AS feed, event_date, event_id AS record_id, customer_id,
           concat_ws(',', if(event_id IS NULL, 'event_id', NULL),
                          if(session_id IS NULL, 'session_id', NULL),
                          if(event_ts IS NULL, 'event_ts', NULL),
                          if(watched_minutes IS NULL, 'watched_minutes', NULL),
                          if(ingest_ts IS NULL, 'ingest_ts', NULL)) AS missing_fields
    FROM watch_accepted
    UNION ALL
    SELECT 'search', event_date, search_id, customer_id,
           concat_ws(',', if(search_id IS NULL, 'search_id', NULL),
                          if(search_ts IS NULL, 'search_ts', NULL))
    FROM search_accepted
)
WHERE missing_fields <> ''
