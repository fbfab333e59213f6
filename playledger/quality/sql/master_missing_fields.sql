WITH required(master, names) AS (VALUES
    ('subscribers', ['customer_id', 'plan_type', 'contract_months', 'region', 'signup_date']),
    ('titles', ['content_id', 'title', 'category', 'duration_minutes'])
), fields AS (
    SELECT master, unnest(names) AS field_name, generate_subscripts(names, 1) AS place FROM required
), delivered AS (
    SELECT 'subscribers' AS master, delivery_id,
           [customer_id, plan_type, contract_months::VARCHAR, region, signup_date::VARCHAR] AS cells
    FROM subscriber_deliveries
    UNION ALL
    SELECT 'titles', delivery_id, [content_id, title, category, duration_minutes::VARCHAR]
    FROM title_deliveries
)
SELECT master, field_name,
       count(delivery_id) AS rows_checked,
       count(delivery_id) FILTER (cells[place] IS NULL) AS null_rows,
       count(delivery_id) FILTER (trim(cells[place], ' ') = '') AS blank_rows,
       count(DISTINCT delivery_id) FILTER (coalesce(trim(cells[place], ' '), '') = '') AS deliveries
FROM fields LEFT JOIN delivered USING (master)
GROUP BY master, field_name
