-- uses: watch_accepted
SELECT event_date, content_id, title, category,
       count(*) AS views,
       count(DISTINCT customer_id) AS unique_viewers,
       round(sum(watched_minutes::DECIMAL(28, 9)), 2)::DOUBLE AS watch_minutes,
       round(avg(completion_ratio)::DECIMAL(20, 12), 4)::DOUBLE AS completion_rate
FROM watch_accepted
GROUP BY ALL
