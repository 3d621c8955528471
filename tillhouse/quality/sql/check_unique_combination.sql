SELECT product_id, customer_id, count(*) AS row_count, count(DISTINCT review_id) AS distinct_reviews
FROM raw_reviews
GROUP BY ALL
HAVING row_count > 1
