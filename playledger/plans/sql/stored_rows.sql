-- One row for each row of each table in a store that has loaded all events.
-- uses: event_outcomes, customer_snapshot, content_kpis, search_trends, monthly_search_trends
SELECT 'watch_bronze' AS table_name, event_date FROM watch_events
UNION ALL SELECT 'search_bronze', event_date FROM search_events
UNION ALL SELECT feed || if(rejection_reason IS NULL, '_accepted', '_quarantined'), event_date
          FROM event_outcomes
UNION ALL SELECT 'customer_snapshot', NULL FROM customer_snapshot
UNION ALL SELECT 'content_kpis', event_date FROM content_kpis
UNION ALL SELECT 'search_trends', event_date FROM search_trends
UNION ALL SELECT 'monthly_search_trends', NULL FROM monthly_search_trends
