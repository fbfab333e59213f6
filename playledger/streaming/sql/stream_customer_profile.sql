-- uses: customer_snapshot
SELECT customer_id, view_events, watch_minutes, last_watch_at, searches, search_clicks,
       last_search_at, engagement_segment
FROM customer_snapshot
WHERE view_events > 0 OR searches > 0
