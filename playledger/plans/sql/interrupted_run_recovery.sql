-- uses: stored_rows, stored_tables, logged_dates
SELECT table_name, row_count,
       CASE WHEN table_name NOT IN ('customer_snapshot', 'monthly_search_trends') THEN (
           SELECT count(*) FROM stored_rows r
           WHERE r.table_name = t.table_name
             AND event_date = (SELECT max(event_date) FROM logged_dates))
       END AS recovered_rows
FROM stored_tables t
