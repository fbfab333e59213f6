-- uses: watch_accepted
SELECT *, views / sum(views) OVER () AS view_share,
       watch_minutes / nullif(sum(watch_minutes) OVER (), 0) AS minute_share
FROM (SELECT category, count(*) AS views, coalesce(fsum(watched_minutes), 0) AS watch_minutes
      FROM watch_accepted GROUP BY ALL)
