-- uses: watch_classified
SELECT * FROM watch_classified WHERE rejection_reason IS NOT NULL
