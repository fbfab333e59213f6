-- uses: watch_classified
SELECT * EXCLUDE (rejection_reason),
       if(watched_minutes < duration_minutes, watched_minutes / duration_minutes, 1)
           AS completion_ratio
FROM watch_classified
WHERE rejection_reason IS NULL
