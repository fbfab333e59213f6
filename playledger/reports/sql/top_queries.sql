-- uses: normalized_searches
SELECT row_number() OVER (ORDER BY count(*) DESC, query)::INT AS position, query,
       count(*) AS searches, count(DISTINCT customer_id) AS searchers,
       count(*) FILTER (clicked) AS clicks, clicks / searches AS search_ctr
FROM normalized_searches
GROUP BY query
QUALIFY position <= 25
