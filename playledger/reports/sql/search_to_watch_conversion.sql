-- uses: normalized_searches, watch_accepted
WITH followed AS (
    SELECT *, (SELECT min(event_ts) FROM watch_accepted v
               WHERE clicked AND v.customer_id = s.customer_id AND content_id = result_content_id
                 AND event_ts BETWEEN search_ts AND search_ts + INTERVAL 30 MINUTE) AS played_ts
    FROM normalized_searches s
)
SELECT query, count(*) AS searches, count(*) FILTER (clicked) AS clicks,
       count(played_ts) AS conversions, conversions / nullif(clicks, 0) AS conversion_rate,
       avg(epoch_us(played_ts) - epoch_us(search_ts)) / 1e6 AS avg_seconds_to_play
FROM followed
GROUP BY query
