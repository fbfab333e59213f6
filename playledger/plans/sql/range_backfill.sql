-- uses: stored_rows
SELECT event_date,
       event_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AS backfilled,
       count(*) FILTER (table_name = 'watch_accepted') AS watch_accepted,
       count(*) FILTER (table_name = 'watch_quarantined') AS watch_quarantined,
       count(*) FILTER (table_name = 'search_accepted') AS search_accepted,
       count(*) FILTER (table_name = 'search_quarantined') AS search_quarantined,
       count(*) FILTER (table_name = 'content_kpis') AS content_kpi_rows,
       count(*) FILTER (table_name = 'search_trends') AS search_trend_rows
FROM stored_rows
WHERE event_date IS NOT NULL
GROUP BY event_date
