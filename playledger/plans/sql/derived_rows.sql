-- Every row of the silver tables and the products, as text.
-- uses: watch_accepted, watch_quarantined, search_accepted, search_quarantined
-- uses: customer_snapshot, content_kpis, search_trends, monthly_search_trends
SELECT 'watch_accepted' AS table_name, to_json(t) AS content FROM watch_accepted t
UNION ALL SELECT 'watch_quarantined', to_json(t) FROM watch_quarantined t
UNION ALL SELECT 'search_accepted', to_json(t) FROM search_accepted t
UNION ALL SELECT 'search_quarantined', to_json(t) FROM search_quarantined t
UNION ALL SELECT 'customer_snapshot', to_json(t) FROM customer_snapshot t
UNION ALL SELECT 'content_kpis', to_json(t) FROM content_kpis t
UNION ALL SELECT 'search_trends', to_json(t) FROM search_trends t
UNION ALL SELECT 'monthly_search_trends', to_json(t) FROM monthly_search_trends t
