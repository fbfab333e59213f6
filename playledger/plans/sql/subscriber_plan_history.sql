-- uses: sound_subscriber_rows
WITH states AS (
    FROM (FROM subscribers UNION ALL BY NAME FROM sound_subscriber_rows)
    QUALIFY row_number() OVER (PARTITION BY customer_id, delivered_ts ORDER BY delivery_id DESC) = 1
), changes AS (
    FROM states
    QUALIFY (plan_type, contract_months, region, status) IS DISTINCT FROM
        lag((plan_type, contract_months, region, status)) OVER (
            PARTITION BY customer_id ORDER BY delivered_ts NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version,
       plan_type, contract_months, region, status,
       delivered_ts AS valid_from,
       lead(delivered_ts) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY delivered_ts NULLS FIRST)
