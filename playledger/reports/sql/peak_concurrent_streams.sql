-- uses: watch_accepted
WITH occupied AS (
    SELECT region,
           date_trunc('minute', event_ts) + to_minutes(unnest(range(ceil(watched_minutes)::BIGINT)))
               AS clock_minute
    FROM watch_accepted
    WHERE event_ts IS NOT NULL AND watched_minutes IS NOT NULL
)
SELECT region, clock_minute::DATE AS play_date, max(streams) AS peak_streams,
       first(clock_minute ORDER BY streams DESC, clock_minute) AS peak_minute,
       sum(streams)::BIGINT AS stream_minutes
FROM (SELECT *, count(*) AS streams FROM occupied GROUP BY ALL)
GROUP BY ALL
