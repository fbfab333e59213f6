-- uses: watch_accepted, search_accepted
SELECT (SELECT count(*) FROM subscribers) AS customers,
       (SELECT count(DISTINCT customer_id) FROM watch_accepted) AS active_customers,
       count(*) AS searches,
       count(*) FILTER (clicked) AS search_clicks,
       search_clicks / nullif(searches, 0) AS search_ctr
FROM search_accepted
