SELECT
    * REPLACE (trim(review_title, ' ') AS review_title, trim(review_text, ' ') AS review_text),
    (rating >= 4) IS TRUE AS is_positive_review,
    length(trim(review_text, ' '))::INT AS review_length
FROM raw_reviews
