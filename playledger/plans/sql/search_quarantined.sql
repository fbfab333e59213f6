-- uses: search_classified
SELECT * FROM search_classified WHERE rejection_reason IS NOT NULL
