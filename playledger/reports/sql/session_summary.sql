-- uses: watch_accepted
SELECT customer_id, session_id, count(*) AS views, count(DISTINCT content_id) AS titles,
       coalesce(fsum(watched_minutes), 0) AS watch_minutes,
       min(event_ts) AS first_play_ts, max(event_ts) AS last_play_ts,
       first(content_id ORDER BY event_ts, content_id) FILTER (event_ts NOTNULL)
           AS first_content_id,
       last(content_id ORDER BY event_ts, content_id) FILTER (event_ts NOTNULL) AS last_content_id
FROM watch_accepted
WHERE session_id IS NOT NULL
GROUP BY ALL
