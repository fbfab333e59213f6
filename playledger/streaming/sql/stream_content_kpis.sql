-- uses: content_kpis
SELECT * FROM content_kpis
