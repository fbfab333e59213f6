SELECT * FROM watch_events
QUALIFY row_number() OVER (
    PARTITION BY event_date, event_id
    ORDER BY ingest_ts DESC, customer_id DESC, content_id DESC, session_id DESC, event_ts DESC,
             device DESC, watched_minutes DESC) = 1
