-- uses: watch_accepted
SELECT *, row_number() OVER ranking AS position,
       sum(views) OVER ranking / nullif(sum(views) OVER (), 0) AS cumulative_share,
       CASE WHEN views = 0 THEN 'unwatched'
            WHEN 5 * (sum(views) OVER ranking - views) < 4 * sum(views) OVER () THEN 'head'
            ELSE 'tail' END AS tier
FROM (SELECT content_id, titles.category, count(event_date) AS views
      FROM titles LEFT JOIN watch_accepted USING (content_id) GROUP BY ALL)
WINDOW ranking AS (ORDER BY views DESC, content_id)
