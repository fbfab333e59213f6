-- uses: watch_accepted, viewing_months
SELECT strftime(month_start, '%Y-%m') AS month, content_id, title, category,
       count(*) FILTER (event_date >= month_start) AS views,
       count(*) FILTER (event_date < month_start) AS previous_views,
       views - previous_views AS change,
       change / nullif(previous_views, 0) AS change_rate,
       ['declining', 'flat', 'growing'][sign(change) + 2] AS trend
FROM viewing_months JOIN watch_accepted ON date_diff('month', event_date, month_start) IN (0, 1)
WHERE month_start > (SELECT min(month_start) FROM viewing_months)
GROUP BY month_start, content_id, title, category
