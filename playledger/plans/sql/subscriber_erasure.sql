WITH erased AS (
    SELECT customer_id FROM subscribers WHERE status = 'closed'
), other_watch AS (
    FROM watch_events ANTI JOIN erased USING (customer_id)
), other_search AS (
    FROM search_events ANTI JOIN erased USING (customer_id)
), other_subscribers AS (
    FROM subscribers ANTI JOIN erased USING (customer_id)
), earlier AS (
    SELECT table_name, row_count FROM ${stored_tables}
    UNION ALL SELECT 'subscribers', count(*) FROM subscribers
), later AS (
    WITH watch_events AS (FROM other_watch), search_events AS (FROM other_search),
         subscribers AS (FROM other_subscribers)
    SELECT table_name, row_count,
           if(table_name SIMILAR TO '.*_(snapshot|kpis|trends)', coalesce(sum(events), 0), NULL) AS total
    FROM ${stored_tables} LEFT JOIN ${product_rows} ON table_name = product
    GROUP BY table_name, row_count
    UNION ALL SELECT 'subscribers', count(*), NULL FROM subscribers
), owners AS (
    SELECT unnest(['subscribers', 'customer_snapshot']) AS table_name, customer_id FROM subscribers
    UNION ALL SELECT 'watch_bronze', customer_id FROM watch_events
    UNION ALL SELECT 'search_bronze', customer_id FROM search_events
    UNION ALL SELECT 'watch_accepted', customer_id FROM ${watch_accepted}
    UNION ALL SELECT 'watch_quarantined', customer_id FROM ${watch_quarantined}
    UNION ALL SELECT 'search_accepted', customer_id FROM ${search_accepted}
    UNION ALL SELECT 'search_quarantined', customer_id FROM ${search_quarantined}
), matching AS (
    SELECT table_name, count(*) AS n FROM owners SEMI JOIN erased USING (customer_id) GROUP BY ALL
)
SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
       if(table_name SIMILAR TO '.*_(kpis|trends)', NULL, coalesce(n, 0)) AS matching_before,
       0 * matching_before AS matching_after, total::BIGINT AS event_total
FROM earlier JOIN later USING (table_name) LEFT JOIN matching USING (table_name)
