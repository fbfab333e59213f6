WITH raw AS (
    SELECT 'watch' AS feed, event_date, event_ts AS happened, ingest_ts FROM watch_events
    UNION ALL SELECT 'search', event_date, search_ts, ingest_ts FROM search_events
), lags AS (
    SELECT *, (epoch_us(ingest_ts) - epoch_us(happened)) / 1e6 AS lag_seconds FROM raw
), ranked AS (
    SELECT *, count(lag_seconds) OVER (PARTITION BY feed, event_date ORDER BY lag_seconds) AS up_to,
           count(lag_seconds) OVER (PARTITION BY feed, event_date) AS total
    FROM lags
)
SELECT feed, event_date, count(*) AS row_count, count(lag_seconds) AS measured,
       min(lag_seconds) FILTER (100 * up_to >= 50 * total) AS p50_lag,
       min(lag_seconds) FILTER (100 * up_to >= 99 * total) AS p99_lag,
       max(lag_seconds) AS max_lag,
       count(*) FILTER (lag_seconds < 0) AS clock_ahead,
       count(*) FILTER (happened::DATE < event_date) AS from_earlier_day
FROM ranked
GROUP BY ALL
