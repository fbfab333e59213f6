-- uses: content_kpis, watch_after_replay
WITH replayed AS (WITH watch_events AS (FROM watch_after_replay) FROM ${content_kpis})
SELECT event_date, content_id,
       CASE WHEN b.views IS NULL THEN 'added' WHEN a.views IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       b.views AS views_before, a.views AS views_after,
       b.unique_viewers AS unique_viewers_before, a.unique_viewers AS unique_viewers_after,
       b.watch_minutes AS watch_minutes_before, a.watch_minutes AS watch_minutes_after
FROM content_kpis b FULL JOIN replayed a USING (event_date, content_id)
WHERE b.views IS DISTINCT FROM a.views
   OR b.unique_viewers IS DISTINCT FROM a.unique_viewers
   OR b.watch_minutes IS DISTINCT FROM a.watch_minutes
