-- uses: watch_accepted
WITH by_day AS (
    SELECT content_id, avg(completion) AS completion_by_day
    FROM (SELECT content_id, event_date, avg(completion_ratio) AS completion
          FROM watch_accepted GROUP BY ALL)
    GROUP BY ALL
)
SELECT content_id, title, category, count(*) AS views, count(DISTINCT customer_id) AS viewers,
       coalesce(fsum(watched_minutes), 0) AS watch_minutes,
       avg(completion_ratio) AS completion_by_view, completion_by_day
FROM watch_accepted JOIN by_day USING (content_id)
GROUP BY ALL
