-- uses: delivered_rows
SELECT master, delivery_id, count(*) AS row_count,
       count(DISTINCT record_id) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (NOT complete) AS incomplete_rows,
       if(repeated_keys + incomplete_rows > 0, 'failed', 'loaded') AS status
FROM (SELECT *, count(*) OVER (PARTITION BY master, delivery_id, record_id) AS copies
      FROM delivered_rows)
GROUP BY master, delivery_id
