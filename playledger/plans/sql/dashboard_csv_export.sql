-- uses: customer_snapshot, content_kpis, search_trends, monthly_search_trends
WITH headers(product, header) AS (VALUES
    ('customer_snapshot',
     'customer_id,full_name,plan_type,contract_months,monthly_fee_usd,region,signup_date,status,'
     || 'view_events,sessions,unique_titles,watch_minutes,avg_completion_rate,last_watch_at,'
     || 'searches,search_clicks,last_search_at,favorite_category,engagement_segment'),
    ('content_kpis',
     'event_date,content_id,title,category,views,unique_viewers,watch_minutes,completion_rate'),
    ('search_trends', 'event_date,query,result_category,searches,clicks,click_through_rate'),
    ('monthly_search_trends', 'month,query,searches,clicks')
), records AS (
    SELECT 'customer_snapshot' AS product, view_events AS events, [customer_id] AS parts
    FROM customer_snapshot
    UNION ALL SELECT 'content_kpis', views, [event_date::VARCHAR, content_id] FROM content_kpis
    UNION ALL SELECT 'search_trends', searches,
                     [event_date::VARCHAR, query, coalesce(result_category, '')] FROM search_trends
    UNION ALL SELECT 'monthly_search_trends', searches, [coalesce(month, ''), query]
              FROM monthly_search_trends
)
SELECT product, header, count(events) AS data_rows, coalesce(sum(events), 0)::BIGINT AS event_total,
       array_to_string(min(parts), '|') AS first_key, array_to_string(max(parts), '|') AS last_key
FROM headers LEFT JOIN records USING (product)
GROUP BY ALL
