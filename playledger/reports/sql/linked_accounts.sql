-- uses: watch_accepted
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM watch_accepted a JOIN watch_accepted b USING (session_id)
), reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM subscribers
    UNION
    SELECT customer_id, other FROM reached JOIN links ON member = one
), viewing AS (
    SELECT customer_id AS member, count(*) AS views FROM watch_accepted GROUP BY ALL
)
SELECT customer_id, min(member) AS household_id, count(*) AS household_size,
       coalesce(sum(views), 0)::BIGINT AS household_views
FROM reached LEFT JOIN viewing USING (member)
GROUP BY ALL
