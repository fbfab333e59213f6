-- uses: content_kpis, watch_accepted
SELECT coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(unique_viewers), 0)::BIGINT AS unique_viewers_summed,
       (SELECT count(DISTINCT customer_id) FROM watch_accepted) AS unique_viewers_true,
       coalesce(fsum(watch_minutes), 0) / 60 AS watch_hours,
       avg(completion_rate) AS completion_rate_plain,
       weighted_avg(completion_rate, views) AS completion_rate_weighted
FROM content_kpis
