-- uses: viewing_days
SELECT DISTINCT date_trunc('month', day)::DATE AS month_start FROM viewing_days
