-- uses: watch_accepted, sound_subscriber_rows
WITH credited AS (
    SELECT *, coalesce((
        SELECT d.plan_type FROM sound_subscriber_rows d
        WHERE d.customer_id = v.customer_id AND delivered_ts <= coalesce(event_ts, event_date)
        ORDER BY delivered_ts DESC, delivery_id DESC LIMIT 1), v.plan_type) AS plan_held
    FROM watch_accepted v
)
SELECT event_date, plan_held AS plan_type,
       count(*) AS views, count(DISTINCT customer_id) AS viewers,
       coalesce(fsum(watched_minutes), 0) AS watch_minutes,
       count(*) FILTER (plan_held <> credited.plan_type) AS reassigned_views
FROM credited
GROUP BY event_date, plan_held
