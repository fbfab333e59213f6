-- uses: watch_accepted
WITH entries AS (
    SELECT region, strftime(event_date, '%Y-%m') AS month, content_id, title,
           count(DISTINCT customer_id) AS viewers, count(*) AS views
    FROM watch_accepted GROUP BY ALL
), audiences AS (
    SELECT region, strftime(event_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS audience
    FROM watch_accepted GROUP BY ALL
)
SELECT region, month,
       row_number() OVER (
           PARTITION BY region, month ORDER BY viewers DESC, views DESC, content_id
       )::INT AS position,
       content_id, title, viewers, views, viewers / audience AS reach
FROM entries JOIN audiences USING (region, month)
QUALIFY position <= 10
