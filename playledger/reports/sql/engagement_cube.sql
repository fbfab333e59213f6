-- uses: watch_accepted
SELECT grouping(plan_type, region, category, device)::INT AS rolled_up,
       plan_type, region, category, device,
       count(*) AS views, count(DISTINCT customer_id) AS viewers,
       coalesce(fsum(watched_minutes), 0) / 60 AS watch_hours
FROM watch_accepted
GROUP BY CUBE (plan_type, region, category, device)
HAVING count(*) > 0
