-- uses: event_outcomes
SELECT feed, event_date, rejection_reason, count(*) AS rejected,
       count(DISTINCT customer_id) AS customers, count(*) / min(day_size) AS share_of_day,
       min(record_id) AS example_id
FROM (SELECT *, count(*) OVER (PARTITION BY feed, event_date) AS day_size FROM event_outcomes)
WHERE rejection_reason IS NOT NULL
GROUP BY ALL
