WITH counted AS (
    SELECT DISTINCT search_id, search_ts, lower(trim(query, ' ')) AS query
    FROM search_events e SEMI JOIN subscribers USING (customer_id)
    WHERE search_id IS NOT NULL AND search_ts IS NOT NULL AND trim(e.query, ' ') <> ''
), windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, search_ts) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           query
    FROM counted
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, query)::INT AS position,
       query, count(*) AS searches
FROM windowed
GROUP BY window_start, query
QUALIFY position <= 5
