-- uses: merged_titles
WITH titles AS (FROM merged_titles)
FROM ${content_kpis}
