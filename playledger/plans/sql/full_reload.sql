-- uses: logged_dates
WITH later_watch AS (
    SELECT * FROM watch_events WHERE event_date > (SELECT min(event_date) FROM logged_dates)
), later_search AS (
    SELECT * FROM search_events WHERE event_date > (SELECT min(event_date) FROM logged_dates)
)
SELECT * FROM (
    WITH watch_events AS (FROM later_watch), search_events AS (FROM later_search)
    FROM ${stored_tables}
)
