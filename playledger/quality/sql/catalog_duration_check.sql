-- uses: watch_latest
SELECT content_id, title, duration_minutes, count(*) AS plays,
       count(*) FILTER (overruns) AS overruns,
       count(DISTINCT event_date) FILTER (overruns) AS overrun_days,
       list_sort(list(watched_minutes))[(count(*) + 1) // 2] AS median_minutes
FROM (
    SELECT *, watched_minutes > 1.25 * duration_minutes AS overruns
    FROM watch_latest JOIN titles USING (content_id)
    WHERE watched_minutes > 0 AND NOT isnan(watched_minutes)
) timed
GROUP BY content_id, title, duration_minutes
HAVING overrun_days > 1 AND 5 * count(*) FILTER (timed.overruns) > count(*)
