-- uses: event_outcomes
WITH days AS (
    SELECT feed, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
           AS event_date
    FROM event_outcomes GROUP BY feed
), daily AS (
    SELECT feed, event_date, count(o.feed) AS events, count(rejection_reason) AS rejected
    FROM days LEFT JOIN event_outcomes o USING (feed, event_date) GROUP BY ALL
)
SELECT *,
       if(count(*) OVER week_before = 7, median(events) OVER week_before, NULL)::BIGINT
           AS usual_events,
       CASE WHEN events < usual_events / 2 THEN 'low'
            WHEN events > usual_events * 2 THEN 'high'
            WHEN usual_events IS NOT NULL THEN 'normal' END AS volume,
       rejected > events / 5 AS rejection_alert
FROM daily
WINDOW week_before AS (
    PARTITION BY feed ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
