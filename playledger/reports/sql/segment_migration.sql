-- uses: watch_accepted, viewing_months
WITH monthly AS (
    SELECT s.customer_id, month_start, round(sum(watched_minutes::DECIMAL(28, 9)), 2) AS total,
           CASE WHEN total >= 500 THEN 'Power viewer'
                WHEN total >= 120 THEN 'Regular viewer'
                ELSE 'Light viewer' END AS to_segment
    FROM (SELECT * FROM subscribers, viewing_months) s
    LEFT JOIN watch_accepted v
      ON s.customer_id = v.customer_id AND date_trunc('month', event_date) = month_start
    GROUP BY s.customer_id, month_start
), moves AS (
    SELECT *, lag(to_segment) OVER (PARTITION BY customer_id ORDER BY month_start) AS from_segment
    FROM monthly
)
SELECT strftime(month_start, '%Y-%m') AS month, from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_segment) AS share
FROM moves
WHERE from_segment IS NOT NULL
GROUP BY month_start, from_segment, to_segment
