WITH versions AS (
    SELECT 'watch' AS feed, event_date, event_id AS record_id, ingest_ts, copies
    FROM (SELECT *, count(*) AS copies FROM watch_events GROUP BY ALL)
    UNION ALL
    SELECT 'search', event_date, search_id, ingest_ts, copies
    FROM (SELECT *, count(*) AS copies FROM search_events GROUP BY ALL)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feed, event_date, record_id ORDER BY ingest_ts DESC) AS age
    FROM versions
)
SELECT feed, event_date, record_id, sum(copies)::BIGINT AS row_count, count(*) AS versions,
       max(ingest_ts) AS latest_ingest_ts,
       CASE WHEN count(*) = 1 THEN 'identical'
            WHEN count(*) FILTER (age = 1) > 1 THEN 'tied'
            ELSE 'superseded' END AS kind
FROM ranked
GROUP BY ALL
HAVING sum(copies) > 1
