-- uses: watch_classified, search_classified
SELECT 'watch' AS feed, event_date, event_id AS record_id, customer_id, rejection_reason
FROM watch_classified
UNION ALL
SELECT 'search', event_date, search_id, customer_id, rejection_reason FROM search_classified
