-- uses: watch_accepted, search_accepted, customer_category_minutes
WITH watching AS (
    SELECT customer_id, count(*) AS plays, count(DISTINCT session_id) AS session_count,
           count(DISTINCT content_id) AS title_count,
           round(sum(watched_minutes::DECIMAL(28, 9)), 2)::DOUBLE AS minute_total,
           round(avg(completion_ratio)::DECIMAL(20, 12), 4)::DOUBLE AS completion,
           max(event_ts) AS last_watch_at
    FROM watch_accepted GROUP BY ALL
), searching AS (
    SELECT customer_id, count(*) AS search_count, count(*) FILTER (clicked) AS click_count,
           max(search_ts) AS last_search_at
    FROM search_accepted GROUP BY ALL
), favorites AS (
    SELECT customer_id, category FROM customer_category_minutes WHERE position = 1
)
SELECT s.*,
       coalesce(plays, 0) AS view_events,
       coalesce(session_count, 0) AS sessions,
       coalesce(title_count, 0) AS unique_titles,
       coalesce(minute_total, 0) AS watch_minutes,
       coalesce(completion, 0) AS avg_completion_rate,
       last_watch_at,
       coalesce(search_count, 0) AS searches,
       coalesce(click_count, 0) AS search_clicks,
       last_search_at,
       coalesce(category, 'No activity') AS favorite_category,
       CASE WHEN minute_total >= 500 THEN 'Power viewer'
            WHEN minute_total >= 120 THEN 'Regular viewer'
            ELSE 'Light viewer' END AS engagement_segment
FROM subscribers s
LEFT JOIN watching USING (customer_id)
LEFT JOIN searching USING (customer_id)
LEFT JOIN favorites USING (customer_id)
