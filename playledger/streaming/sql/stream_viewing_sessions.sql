WITH distinct_plays AS (
    SELECT DISTINCT customer_id, event_id, event_ts
    FROM watch_events SEMI JOIN subscribers USING (customer_id)
    WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
), marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts)
                         + INTERVAL 3 HOUR AS opens
    FROM distinct_plays
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_ts) AS sitting
    FROM marked
)
SELECT customer_id, min(event_ts) AS first_play_ts, max(event_ts) AS last_play_ts, count(*) AS plays
FROM numbered
GROUP BY customer_id, sitting
