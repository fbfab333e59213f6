-- uses: normalized_searches
SELECT query, count(*) AS searches,
       count(*) FILTER (clicked IS NOT TRUE) AS unclicked,
       count(*) FILTER (clicked IS NOT TRUE AND content_id IS NULL) AS no_result,
       count(DISTINCT customer_id) FILTER (clicked IS NOT TRUE AND content_id IS NULL)
           AS customers_without_result,
       unclicked / searches AS unclicked_share,
       no_result / searches AS no_result_share
FROM normalized_searches LEFT JOIN titles ON result_content_id = content_id
GROUP BY query
HAVING unclicked > 0
