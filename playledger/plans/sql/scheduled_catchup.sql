-- uses: logged_dates, watch_accepted, normalized_searches, content_kpis, search_trends
WITH runs AS (SELECT event_date AS day FROM logged_dates ORDER BY event_date DESC LIMIT 3)
SELECT day AS event_date,
       row_number() OVER (ORDER BY day)::INT AS run_order,
       (SELECT count(*) FROM watch_accepted t WHERE t.event_date = day) AS watch_accepted,
       (SELECT count(*) FROM normalized_searches t WHERE t.event_date = day) AS search_accepted,
       (SELECT count(*) FROM content_kpis t WHERE t.event_date <= day) AS content_kpi_rows,
       (SELECT count(*) FROM search_trends t WHERE t.event_date <= day) AS search_trend_rows,
       (SELECT count(DISTINCT (strftime(search_ts, '%Y-%m'), query)) FROM normalized_searches t
        WHERE t.event_date <= day) AS monthly_trend_rows,
       (SELECT count(DISTINCT customer_id) FROM watch_accepted t
        WHERE t.event_date <= day) AS active_customers
FROM runs
