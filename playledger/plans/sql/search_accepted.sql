-- uses: search_classified
SELECT * EXCLUDE (rejection_reason) FROM search_classified WHERE rejection_reason IS NULL
