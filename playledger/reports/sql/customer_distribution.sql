-- uses: customer_snapshot
SELECT CASE WHEN grouping(plan_type) = 0 THEN 'plan_contract'
            WHEN grouping(engagement_segment) = 0 THEN 'engagement_segment'
            WHEN grouping(favorite_category) = 0 THEN 'favorite_category'
            ELSE 'region' END AS dimension,
       coalesce(plan_type, engagement_segment, favorite_category, region) AS group_value,
       contract_months,
       count(*) AS customers,
       count(*) FILTER (view_events > 0) AS active_customers,
       count(*) / (SELECT count(*) FROM subscribers) AS share
FROM customer_snapshot
GROUP BY GROUPING SETS ((plan_type, contract_months), engagement_segment, favorite_category, region)
