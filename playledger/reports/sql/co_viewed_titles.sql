-- uses: watch_accepted
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS size
    FROM (SELECT DISTINCT content_id, customer_id FROM watch_accepted)
), pairs AS (
    SELECT a.content_id, b.content_id AS other_content_id, count(*) AS shared_viewers,
           count(*) / (min(a.size + b.size) - count(*)) AS similarity
    FROM audiences a JOIN audiences b USING (customer_id)
    WHERE a.content_id <> b.content_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT content_id,
       row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, other_content_id)::INT
           AS position,
       other_content_id, shared_viewers, similarity
FROM pairs
QUALIFY position <= 10
