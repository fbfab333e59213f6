SELECT 'watch' AS feed, * FROM watch_csv_lines
UNION ALL
SELECT 'search', * FROM search_csv_lines
