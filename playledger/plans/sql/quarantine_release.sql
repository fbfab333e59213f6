-- uses: event_outcomes, subscriber_master_merge, merged_titles
WITH rejudged AS (
    WITH subscribers AS (FROM subscriber_master_merge), titles AS (FROM merged_titles)
    FROM ${event_outcomes}
)
SELECT o.feed, o.event_date, o.record_id, o.rejection_reason AS old_reason,
       r.rejection_reason AS new_reason, r.rejection_reason IS NULL AS released
FROM event_outcomes o
JOIN rejudged r
  ON o.feed = r.feed AND o.event_date = r.event_date
 AND o.record_id IS NOT DISTINCT FROM r.record_id
WHERE o.rejection_reason IS NOT NULL
