SELECT * FROM watch_events ANTI JOIN watch_redeliveries USING (event_date)
UNION ALL
SELECT * FROM watch_redeliveries
