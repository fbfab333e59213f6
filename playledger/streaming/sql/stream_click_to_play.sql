SELECT DISTINCT search_id, event_id, customer_id, content_id, search_ts, event_ts,
       (epoch_us(event_ts) - epoch_us(search_ts)) / 1e6 AS seconds_to_play
FROM search_events JOIN watch_events USING (customer_id)
WHERE clicked AND search_id IS NOT NULL AND event_id IS NOT NULL AND result_content_id = content_id
  AND event_ts BETWEEN search_ts AND search_ts + INTERVAL 30 MINUTE
