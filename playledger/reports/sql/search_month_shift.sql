-- uses: normalized_searches
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(search_ts)) + INTERVAL 1 MONTH,
                                  max(search_ts), INTERVAL 1 MONTH)) AS month_start
    FROM normalized_searches
)
SELECT strftime(month_start, '%Y-%m') AS month, query,
       count(*) FILTER (search_ts >= month_start) AS searches,
       count(*) FILTER (search_ts < month_start) AS previous_searches,
       searches - previous_searches AS change,
       change / nullif(previous_searches, 0) AS change_rate,
       ['declining', 'flat', 'emerging'][sign(change) + 2] AS trend
FROM months JOIN normalized_searches ON date_diff('month', search_ts, month_start) IN (0, 1)
GROUP BY month_start, query
