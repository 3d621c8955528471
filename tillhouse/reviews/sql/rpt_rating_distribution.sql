SELECT
    stars::INT AS rating,
    count(review.rating) AS review_count,
    (100 * review_count / nullif(sum(review_count) OVER (), 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS review_pct
FROM generate_series(1, 5) AS scale(stars) LEFT JOIN raw_reviews AS review ON review.rating = stars
GROUP BY stars
