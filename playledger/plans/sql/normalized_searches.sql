-- uses: search_accepted
SELECT * REPLACE (lower(trim(query, ' ')) AS query) FROM search_accepted
