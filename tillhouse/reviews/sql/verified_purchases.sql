SELECT
    review_id, product_id, customer_id, review_date, first_purchase_date,
    (first_purchase_date <= review_date) IS TRUE AS is_verified_purchase
FROM raw_reviews AS review, LATERAL (
    SELECT min(order_date) AS first_purchase_date
    FROM stg_orders AS header JOIN stg_order_items AS line USING (order_id)
    WHERE header.customer_id = review.customer_id AND line.product_id = review.product_id
        AND order_status <> 'cancelled'
)
