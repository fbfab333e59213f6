-- uses: watch_accepted
SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
FROM watch_accepted
