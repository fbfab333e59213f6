SELECT event_date FROM watch_events UNION SELECT event_date FROM search_events
