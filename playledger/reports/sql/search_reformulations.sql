-- uses: normalized_searches
WITH neighbours AS (
    SELECT *, lead(query) OVER own AS to_query, lead(search_ts) OVER own AS next_ts,
           lead(clicked) OVER own AS next_clicked
    FROM normalized_searches
    WHERE search_ts IS NOT NULL
    WINDOW own AS (PARTITION BY customer_id ORDER BY search_ts, event_date, search_id NULLS FIRST)
)
SELECT query AS from_query, to_query, count(*) AS times, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (next_clicked) AS rescued
FROM neighbours
WHERE clicked IS NOT TRUE AND query <> to_query AND next_ts <= search_ts + INTERVAL 120 SECOND
GROUP BY ALL
