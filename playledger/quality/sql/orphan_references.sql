-- uses: watch_latest, search_latest
SELECT feed, field_name, orphan_id, count(*) AS events,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM (
    SELECT 'watch' AS feed, 'customer_id' AS field_name, customer_id AS orphan_id, event_date
    FROM watch_latest ANTI JOIN subscribers USING (customer_id)
    UNION ALL
    SELECT 'watch', 'content_id', content_id, event_date
    FROM watch_latest ANTI JOIN titles USING (content_id)
    UNION ALL
    SELECT 'search', 'customer_id', customer_id, event_date
    FROM search_latest ANTI JOIN subscribers USING (customer_id)
    UNION ALL
    SELECT 'search', 'result_content_id', result_content_id, event_date
    FROM search_latest ANTI JOIN titles ON result_content_id = content_id
    WHERE result_content_id IS NOT NULL
)
GROUP BY ALL
