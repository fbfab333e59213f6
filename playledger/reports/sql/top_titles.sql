-- uses: watch_accepted
WITH totals AS (
    SELECT content_id, title, category, count(*) AS views,
           round(coalesce(sum(watched_minutes::DECIMAL(28, 9)), 0), 2)::DOUBLE AS watch_minutes
    FROM watch_accepted GROUP BY ALL
)
SELECT 'views' AS ranked_by,
       row_number() OVER (ORDER BY views DESC, content_id)::INT AS position, *
FROM totals QUALIFY position <= 20
UNION ALL
SELECT 'minutes', row_number() OVER (ORDER BY watch_minutes DESC, content_id)::INT AS position, *
FROM totals QUALIFY position <= 20
