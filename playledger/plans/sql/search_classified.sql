-- uses: search_latest
SELECT e.*, s.plan_type, s.region, t.category AS result_category,
       CASE WHEN s.customer_id IS NULL THEN 'unknown_customer'
            WHEN query IS NULL OR trim(query, ' ') = '' THEN 'empty_query'
            WHEN clicked AND t.content_id IS NULL THEN 'clicked_result_not_found'
       END AS rejection_reason
FROM search_latest e
LEFT JOIN subscribers s ON e.customer_id = s.customer_id
LEFT JOIN titles t ON e.result_content_id = t.content_id
