-- uses: watch_accepted, search_accepted
WITH viewing AS (
    SELECT customer_id, count(*) AS plays, max(event_date) AS last_view_date
    FROM watch_accepted GROUP BY ALL
)
SELECT customer_id, plan_type, region, monthly_fee_usd, coalesce(plays, 0) AS earlier_views,
       last_view_date, (as_of - last_view_date)::INT AS days_idle,
       (SELECT count(*) FROM search_accepted e
        WHERE e.customer_id = s.customer_id AND event_date > as_of - 28) AS recent_searches
FROM subscribers s LEFT JOIN viewing USING (customer_id),
     (SELECT max(event_date) AS as_of FROM watch_events)
WHERE status = 'active' AND signup_date <= as_of - 28 AND (last_view_date > as_of - 28) IS NOT TRUE
