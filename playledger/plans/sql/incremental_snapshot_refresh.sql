-- uses: logged_dates, event_outcomes, watch_accepted, customer_snapshot
WITH touched AS (
    SELECT customer_id, count(*) FILTER (feed = 'watch') AS new_views
    FROM event_outcomes
    WHERE rejection_reason IS NULL AND event_date = (SELECT max(event_date) FROM logged_dates)
    GROUP BY customer_id
), earlier AS (
    SELECT customer_id, round(sum(watched_minutes::DECIMAL(28, 9)), 2) AS earlier_minutes
    FROM watch_accepted
    WHERE event_date < (SELECT max(event_date) FROM logged_dates)
    GROUP BY customer_id
)
SELECT customer_id, new_views, view_events, sessions, unique_titles, watch_minutes, searches,
       search_clicks, favorite_category,
       CASE WHEN earlier_minutes >= 500 THEN 'Power viewer'
            WHEN earlier_minutes >= 120 THEN 'Regular viewer'
            ELSE 'Light viewer' END AS previous_segment,
       engagement_segment
FROM touched JOIN customer_snapshot USING (customer_id) LEFT JOIN earlier USING (customer_id)
