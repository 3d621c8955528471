SELECT
    order_id, customer_id,
    first_name AS customer_first_name, last_name AS customer_last_name,
    acquisition_channel AS customer_acquisition_channel,
    order_date, order_status, payment_method,
    order_year, order_month, order_quarter, order_year_month, order_day_of_week,
    subtotal_amount, shipping_cost, tax_amount, discount_amount, total_amount,
    if(total_amount = 0, 0, 100 * discount_amount / total_amount)::DECIMAL(28, 9)::DECIMAL(18, 2)
        AS discount_percentage,
    (total_amount - discount_amount)::DECIMAL(18, 2) AS net_revenue,
    products AS unique_products_count,
    units AS total_items_quantity,
    if(units = 0, 0, subtotal_amount / units)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_item_value,
    is_completed, is_cancelled, has_discount,
    total_amount >= 100 AS is_large_order,
    products >= 5 AS is_multi_product_order,
    customer_age AS customer_age_at_order,
    days_since_signup AS customer_tenure_at_order,
    shipping_address,
    header.created_at AS order_created_at
FROM stg_orders AS header LEFT JOIN stg_customers USING (customer_id), LATERAL (
    SELECT count(DISTINCT product_id) AS products, ifnull(sum(quantity), 0)::BIGINT AS units
    FROM stg_order_items AS line
    WHERE line.order_id = header.order_id
)
