-- uses: watch_accepted, viewing_days
WITH grid AS (
    SELECT DISTINCT date_trunc('week', day)::DATE AS week_start, category
    FROM viewing_days, (SELECT DISTINCT category FROM watch_accepted)
), weekly AS (
    SELECT week_start, grid.category, count(content_id) AS views,
           coalesce(fsum(watched_minutes), 0) / 60 AS watch_hours
    FROM grid LEFT JOIN watch_accepted v
      ON grid.category = v.category AND date_trunc('week', event_date) = week_start
    GROUP BY ALL
), shared AS (
    SELECT *, views / nullif(sum(views) OVER (PARTITION BY week_start), 0) AS view_share FROM weekly
)
SELECT *, lag(views) OVER weeks AS previous_views, lag(watch_hours) OVER weeks AS previous_hours,
       lag(view_share) OVER weeks AS previous_share,
       ['declining', 'flat', 'growing'][sign(views - previous_views) + 2] AS trend
FROM shared
WINDOW weeks AS (PARTITION BY category ORDER BY week_start)
