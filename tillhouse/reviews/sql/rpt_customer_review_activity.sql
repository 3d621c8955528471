SELECT
    customer_id, first_name, last_name, email,
    count(*) AS total_reviews_written,
    avg(rating)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_rating_given,
    min(review_date) AS first_review_date,
    max(review_date) AS last_review_date,
    min(review_age_days) AS days_since_last_review,
    if(avg(rating) < 3, 'Harsh Critic', if(avg(rating) >= 4, 'Enthusiastic Reviewer', 'Balanced Reviewer'))
        AS reviewer_type
FROM fct_reviews LEFT JOIN current_customers USING (customer_id)
WHERE customer_id NOTNULL
GROUP BY ALL
