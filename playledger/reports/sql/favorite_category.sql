-- uses: customer_category_minutes
SELECT best.customer_id, best.category AS favorite_category, best.minute_share AS favorite_share,
       other.category AS runner_up, other.minute_share AS runner_up_share
FROM customer_category_minutes best
LEFT JOIN customer_category_minutes other
    ON best.customer_id = other.customer_id AND other.position = 2
WHERE best.position = 1
