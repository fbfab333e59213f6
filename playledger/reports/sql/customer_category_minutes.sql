-- uses: watch_accepted
SELECT customer_id, category, views, total::DOUBLE AS watch_minutes,
       total / sum(total) OVER (PARTITION BY customer_id) AS minute_share,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(total, 6) DESC, category)::INT
           AS position
FROM (SELECT customer_id, category, count(*) AS views, sum(watched_minutes::DECIMAL(28, 9)) AS total
      FROM watch_accepted GROUP BY ALL)
