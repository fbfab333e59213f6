-- uses: watch_classified, watch_after_replay
WITH outcomes AS (
    SELECT false AS later, event_date, rejection_reason IS NULL AS accepted FROM watch_classified
    UNION ALL
    SELECT true, event_date, rejection_reason IS NULL
    FROM (WITH watch_events AS (FROM watch_after_replay) FROM ${watch_classified})
)
SELECT event_date,
       event_date IN (SELECT event_date FROM watch_redeliveries) AS replayed,
       count(*) FILTER (NOT later AND accepted) AS accepted_before,
       count(*) FILTER (NOT later AND NOT accepted) AS quarantined_before,
       count(*) FILTER (later AND accepted) AS accepted_after,
       count(*) FILTER (later AND NOT accepted) AS quarantined_after,
       count(*) FILTER (later AND accepted) AS views_after
FROM outcomes
GROUP BY event_date
