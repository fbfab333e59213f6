-- uses: search_trends
SELECT * FROM search_trends
