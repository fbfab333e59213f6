-- uses: watch_accepted, viewing_days
SELECT *, avg(watch_hours) OVER (ORDER BY event_date ROWS 6 PRECEDING) AS hours_7d_avg
FROM (SELECT day AS event_date, count(content_id) AS views,
             coalesce(fsum(watched_minutes), 0) / 60 AS watch_hours
      FROM viewing_days LEFT JOIN watch_accepted v ON day = v.event_date
      GROUP BY day)
