WITH rated AS (
    SELECT * FROM rpt_product_ratings WHERE product_id NOTNULL AND avg_rating NOTNULL
)
SELECT
    'top_rated' AS list_name, row_number() OVER (ORDER BY avg_rating DESC, product_id) AS list_position,
    product_id AS entity_id, product_name AS entity_name, avg_rating AS score
FROM rated
QUALIFY list_position <= 10
UNION ALL
SELECT 'needs_attention', row_number() OVER (ORDER BY avg_rating, product_id), product_id, product_name, avg_rating
FROM rated
WHERE avg_rating < 3
UNION ALL
SELECT
    'most_active', row_number() OVER (ORDER BY total_reviews_written DESC, customer_id),
    customer_id, email, total_reviews_written::DECIMAL(18, 2)
FROM rpt_customer_review_activity
UNION ALL
SELECT 'harsh_critics', row_number() OVER (ORDER BY avg_rating_given, customer_id), customer_id, email, avg_rating_given
FROM rpt_customer_review_activity
WHERE reviewer_type = 'Harsh Critic'
