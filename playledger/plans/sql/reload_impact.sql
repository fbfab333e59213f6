-- uses: derived_rows, stored_tables, subscriber_master_merge, merged_titles
WITH reloaded AS (
    WITH subscribers AS (SELECT * EXCLUDE (action, delivery_id) FROM subscriber_master_merge),
         titles AS (FROM merged_titles)
    FROM ${derived_rows}
), removed AS (
    FROM derived_rows EXCEPT ALL FROM reloaded
), added AS (
    FROM reloaded EXCEPT ALL FROM derived_rows
)
SELECT table_name,
       (SELECT count(*) FROM derived_rows r WHERE r.table_name = t.table_name) AS rows_before,
       (SELECT count(*) FROM reloaded r WHERE r.table_name = t.table_name) AS rows_after,
       (SELECT count(*) FROM removed r WHERE r.table_name = t.table_name) AS removed_rows,
       (SELECT count(*) FROM added r WHERE r.table_name = t.table_name) AS added_rows
FROM stored_tables t
WHERE table_name NOT LIKE '%bronze'
