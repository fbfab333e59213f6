-- uses: stored_rows
SELECT name AS table_name, count(r.table_name) AS row_count,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM unnest([
    'watch_bronze', 'watch_accepted', 'watch_quarantined',
    'search_bronze', 'search_accepted', 'search_quarantined',
    'customer_snapshot', 'content_kpis', 'search_trends', 'monthly_search_trends']) names(name)
LEFT JOIN stored_rows r ON name = r.table_name
GROUP BY name
