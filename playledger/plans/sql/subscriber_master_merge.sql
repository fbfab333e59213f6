-- uses: sound_subscriber_rows
WITH winners AS (
    SELECT * EXCLUDE (delivered_ts)
    FROM (FROM subscribers UNION ALL BY NAME FROM sound_subscriber_rows)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY delivered_ts DESC, delivery_id DESC) = 1
), unchanged AS (
    SELECT * EXCLUDE (delivery_id) FROM winners INTERSECT SELECT * FROM subscribers
)
SELECT * EXCLUDE (delivery_id),
       CASE WHEN customer_id IN (SELECT customer_id FROM unchanged) THEN 'unchanged'
            WHEN customer_id IN (SELECT customer_id FROM subscribers) THEN 'updated'
            ELSE 'inserted' END AS action,
       delivery_id
FROM winners
