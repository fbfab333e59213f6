SELECT 'subscribers' AS master, delivery_id,
       if(trim(customer_id, ' ') <> '', customer_id, NULL) AS record_id,
       (trim(customer_id, ' ') <> '' AND trim(plan_type, ' ') <> '' AND trim(region, ' ') <> ''
        AND contract_months IS NOT NULL AND signup_date IS NOT NULL) IS TRUE AS complete,
       dense_rank() OVER (ORDER BY full_name, plan_type, contract_months, monthly_fee_usd, region,
                                   signup_date, status) AS version
FROM subscriber_deliveries
UNION ALL
SELECT 'titles', delivery_id,
       if(trim(content_id, ' ') <> '', content_id, NULL),
       (trim(content_id, ' ') <> '' AND trim(title, ' ') <> '' AND trim(category, ' ') <> ''
        AND duration_minutes IS NOT NULL) IS TRUE,
       dense_rank() OVER (ORDER BY title, category, duration_minutes, release_year)
FROM title_deliveries
