-- uses: orphan_references
WITH known AS (
    SELECT true AS is_customer, customer_id AS known_id FROM subscribers
    UNION ALL SELECT false, content_id FROM titles
)
SELECT feed, field_name, orphan_id, min(known_id) AS suggested_id, count(*) AS candidates, events
FROM orphan_references
JOIN known ON is_customer = (field_name = 'customer_id')
          AND lower(trim(known_id, ' ')) = lower(trim(orphan_id, ' '))
GROUP BY feed, field_name, orphan_id, events
