SELECT
    product.product_id, product_name, product_category,
    count(*) AS total_reviews,
    avg(rating)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_rating,
    min(rating) AS min_rating,
    max(rating) AS max_rating,
    count(*) FILTER (rating >= 4) AS positive_review_count,
    avg(if(rating >= 4, 100, 0))::DECIMAL(28, 9)::DECIMAL(18, 1) AS positive_review_pct
FROM fct_reviews AS review LEFT JOIN current_products AS product ON product.product_id = review.product_id
GROUP BY ALL
