-- uses: watch_latest
SELECT w.*, s.plan_type, s.region, t.title, t.category, t.duration_minutes,
       CASE WHEN s.customer_id IS NULL THEN 'unknown_customer'
            WHEN t.content_id IS NULL THEN 'unknown_content'
            WHEN watched_minutes <= 0 THEN 'non_positive_watch_duration'
            WHEN watched_minutes > 1.25 * duration_minutes OR isnan(watched_minutes)
                THEN 'watch_duration_exceeds_tolerance'
       END AS rejection_reason
FROM watch_latest w
LEFT JOIN subscribers s ON w.customer_id = s.customer_id
LEFT JOIN titles t ON w.content_id = t.content_id
