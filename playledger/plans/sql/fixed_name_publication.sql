-- uses: logged_dates
WITH last AS (
    SELECT max(event_date) AS day FROM logged_dates
), earlier_watch AS (
    SELECT * FROM watch_events WHERE event_date < (FROM last)
), earlier_search AS (
    SELECT * FROM search_events WHERE event_date < (FROM last)
), seen AS (
    SELECT unnest([1, 2]) AS after_run, * FROM (
        WITH watch_events AS (FROM earlier_watch), search_events AS (FROM earlier_search)
        FROM ${product_rows}
    )
    UNION ALL SELECT 3, * FROM ${product_rows}
)
SELECT after_run, product, count(*) AS gold_rows, count(*) AS export_rows, count(*) AS report_rows,
       sum(events)::BIGINT AS event_total, (FROM last) - if(after_run < 3, 1, 0) AS report_date
FROM seen
GROUP BY after_run, product
