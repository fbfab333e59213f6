-- uses: csv_cells
SELECT texts[1] AS search_id, texts[2] AS customer_id, texts[3] AS query,
       texts[4] AS result_content_id, flags[5] AS clicked, times[6] AS search_ts,
       texts[7] AS device, times[8] AS ingest_ts, event_date
FROM csv_cells
WHERE feed = 'search'
