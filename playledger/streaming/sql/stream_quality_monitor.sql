WITH judged AS (
    SELECT w.*, CASE WHEN s.customer_id IS NULL THEN 1
                     WHEN t.content_id IS NULL THEN 2
                     WHEN watched_minutes <= 0 THEN 3
                     WHEN watched_minutes > 1.25 * duration_minutes OR isnan(watched_minutes) THEN 4
                END AS broken_rule
    FROM watch_events w
    LEFT JOIN subscribers s ON w.customer_id = s.customer_id
    LEFT JOIN titles t ON w.content_id = t.content_id
)
SELECT date_trunc('hour', ingest_ts) AS ingest_hour,
       count(*) AS row_count,
       count(*) FILTER (broken_rule = 1) AS unknown_customer,
       count(*) FILTER (broken_rule = 2) AS unknown_content,
       count(*) FILTER (broken_rule = 3) AS non_positive,
       count(*) FILTER (broken_rule = 4) AS over_tolerance,
       count(*) FILTER (ingest_ts > event_ts + INTERVAL 1 HOUR) AS late_rows,
       count(broken_rule) > count(*) / 5 AS alert
FROM judged
GROUP BY ALL
