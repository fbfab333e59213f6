-- uses: csv_cells
SELECT texts[1] AS event_id, texts[2] AS customer_id, texts[3] AS content_id,
       texts[4] AS session_id, times[5] AS event_ts, texts[6] AS device,
       numbers[7] AS watched_minutes, times[8] AS ingest_ts, event_date
FROM csv_cells
WHERE feed = 'watch'
