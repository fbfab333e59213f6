-- uses: watch_accepted, viewing_months
WITH presence AS (
    SELECT DISTINCT customer_id, date_trunc('month', event_date)::DATE AS month_start, 1 AS active
    FROM watch_accepted
)
SELECT strftime(signup_date, '%Y-%m') AS cohort, plan_type, strftime(month_start, '%Y-%m') AS month,
       date_diff('month', signup_date, month_start)::INT AS months_since_signup,
       count(*) AS cohort_size, count(active) AS active_customers,
       count(active) / count(*) AS retention
FROM subscribers
JOIN viewing_months ON date_trunc('month', signup_date) <= month_start
LEFT JOIN presence USING (customer_id, month_start)
GROUP BY ALL
