-- uses: customer_snapshot
SELECT plan_type, contract_months, count(*) AS customers,
       count(*) FILTER (view_events > 0) AS viewers,
       count(*) FILTER (engagement_segment = 'Power viewer') AS power_viewers,
       avg(watch_minutes) / 60 AS hours_per_customer,
       coalesce(sum(monthly_fee_usd), 0) AS monthly_fees_usd,
       coalesce(sum(monthly_fee_usd) FILTER (view_events = 0), 0) AS idle_fees_usd
FROM customer_snapshot
WHERE status = 'active'
GROUP BY plan_type, contract_months
