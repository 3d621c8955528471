SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('stg_reviews', 'review_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_reviews GROUP BY review_id HAVING count(review_id) > 1))),
    ('stg_reviews', 'review_id', 'not_null',
        (SELECT count(*) FROM stg_reviews WHERE review_id ISNULL)),
    ('stg_reviews', 'product_id', 'not_null',
        (SELECT count(*) FROM stg_reviews WHERE product_id ISNULL)),
    ('stg_reviews', 'customer_id', 'not_null',
        (SELECT count(*) FROM stg_reviews WHERE customer_id ISNULL)),
    ('stg_reviews', 'rating', 'not_null',
        (SELECT count(*) FROM stg_reviews WHERE rating ISNULL)),
    ('stg_reviews', 'review_date', 'not_null',
        (SELECT count(*) FROM stg_reviews WHERE review_date ISNULL)),
    ('stg_reviews', 'rating', 'accepted_values',
        (SELECT count(DISTINCT rating) FROM stg_reviews
        WHERE rating NOT IN (1, 2, 3, 4, 5))),
    ('stg_reviews', 'product_id', 'relationships',
        (SELECT count(product_id) FROM stg_reviews ANTI JOIN stg_products USING (product_id))),
    ('stg_reviews', 'customer_id', 'relationships',
        (SELECT count(customer_id) FROM stg_reviews ANTI JOIN stg_customers USING (customer_id))),
    ('fct_reviews', 'review_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fct_reviews GROUP BY review_id HAVING count(review_id) > 1))),
    ('fct_reviews', 'review_id', 'not_null',
        (SELECT count(*) FROM fct_reviews WHERE review_id ISNULL)),
    ('rpt_product_ratings', 'product_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM rpt_product_ratings GROUP BY product_id HAVING count(product_id) > 1))),
    ('rpt_product_ratings', 'product_id', 'not_null',
        (SELECT count(*) FROM rpt_product_ratings WHERE product_id ISNULL)),
    ('rpt_customer_review_activity', 'customer_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM rpt_customer_review_activity
            GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('rpt_customer_review_activity', 'customer_id', 'not_null',
        (SELECT count(*) FROM rpt_customer_review_activity WHERE customer_id ISNULL))
) AS outcomes(table_name, column_name, check_name, failures)
