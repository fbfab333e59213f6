-- uses: watch_classified
SELECT * EXCLUDE (plan_type, region, title, category, duration_minutes) FROM watch_classified
