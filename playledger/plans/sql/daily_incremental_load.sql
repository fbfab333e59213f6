-- uses: watch_csv_landing, search_csv_landing
WITH loaded AS (
    SELECT min(event_date) AS event_date FROM watch_csv_lines
), watch_after AS (
    SELECT * FROM watch_events ANTI JOIN loaded USING (event_date)
    UNION ALL SELECT * FROM watch_csv_landing SEMI JOIN loaded USING (event_date)
), search_after AS (
    SELECT * FROM search_events ANTI JOIN loaded USING (event_date)
    UNION ALL SELECT * FROM search_csv_landing SEMI JOIN loaded USING (event_date)
), store AS (
    WITH watch_events AS (FROM watch_after), search_events AS (FROM search_after)
    FROM ${stored_rows}
), metrics AS (
    SELECT dataset, metric, [dataset || suffix FOR suffix IN suffixes] AS table_names
    FROM unnest(['watch', 'search']) feeds(dataset),
         (VALUES ('raw', ['_bronze']), ('deduplicated', ['_accepted', '_quarantined']),
                 ('accepted', ['_accepted']), ('quarantined', ['_quarantined'])) m(metric, suffixes)
    UNION ALL
    SELECT name, 'rows', [name]
    FROM unnest(['customer_snapshot', 'content_kpis', 'search_trends', 'monthly_search_trends'])
         products(name)
)
SELECT event_date, dataset, metric,
       (SELECT count(*) FROM store
        WHERE list_contains(table_names, table_name)
          AND (metric = 'rows' OR store.event_date = loaded.event_date)) AS row_count
FROM loaded, metrics
