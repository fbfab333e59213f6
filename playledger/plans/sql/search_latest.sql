SELECT * FROM search_events
QUALIFY row_number() OVER (
    PARTITION BY event_date, search_id
    ORDER BY ingest_ts DESC, customer_id DESC, query DESC, result_content_id DESC, clicked DESC,
             search_ts DESC, device DESC) = 1
