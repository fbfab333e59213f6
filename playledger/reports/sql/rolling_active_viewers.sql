-- uses: watch_accepted, viewing_days
SELECT day AS event_date,
       count(DISTINCT customer_id) FILTER (v.event_date = day) AS active_1d,
       count(DISTINCT customer_id) FILTER (v.event_date > day - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM viewing_days LEFT JOIN watch_accepted v ON v.event_date BETWEEN day - 27 AND day
GROUP BY day
