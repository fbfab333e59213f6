SELECT *, min(event_date) OVER (PARTITION BY event_id) AS first_event_date
FROM watch_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingest_ts DESC, event_date DESC, customer_id DESC, content_id DESC, session_id DESC,
             event_ts DESC, device DESC, watched_minutes DESC) = 1
