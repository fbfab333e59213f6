-- uses: delivered_rows
SELECT master, delivery_id, record_id, count(*) AS row_count,
       count(DISTINCT version) AS versions, versions > 1 AS conflicting
FROM delivered_rows
WHERE record_id IS NOT NULL
GROUP BY master, delivery_id, record_id
HAVING count(*) > 1
