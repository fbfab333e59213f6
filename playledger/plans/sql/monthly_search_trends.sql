-- uses: normalized_searches
SELECT strftime(search_ts, '%Y-%m') AS month, query,
       count(*) AS searches,
       sum(clicked::INT)::BIGINT AS clicks
FROM normalized_searches
GROUP BY ALL
