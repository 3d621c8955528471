SELECT
    *,
    (DATE '2025-07-01' - review_date)::INT AS review_age_days,
    MAP {1: 'Poor', 2: 'Poor', 3: 'Average', 4: 'Good', 5: 'Good'}[rating] AS rating_category
FROM stg_reviews
