-- One row for each row of each product, with the events behind it.
-- uses: customer_snapshot, content_kpis, search_trends, monthly_search_trends
SELECT 'customer_snapshot' AS product, view_events AS events FROM customer_snapshot
UNION ALL SELECT 'content_kpis', views FROM content_kpis
UNION ALL SELECT 'search_trends', searches FROM search_trends
UNION ALL SELECT 'monthly_search_trends', searches FROM monthly_search_trends
