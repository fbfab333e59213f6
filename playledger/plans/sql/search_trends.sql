-- uses: normalized_searches
SELECT event_date, query, result_category,
       count(*) AS searches,
       sum(clicked::INT)::BIGINT AS clicks,
       round(avg(clicked::INT)::DECIMAL(20, 12), 4)::DOUBLE AS click_through_rate
FROM normalized_searches
GROUP BY ALL
