SELECT
    order_id, customer_id, order_date,
    lower(trim(raw.order_status, ' ')) AS order_status,
    ifnull(COLUMNS(['total_amount', 'shipping_cost', 'tax_amount', 'discount_amount']), 0),
    (ifnull(raw.total_amount, 0) + ifnull(raw.discount_amount, 0) - ifnull(raw.shipping_cost, 0)
        - ifnull(raw.tax_amount, 0))
        ::DECIMAL(18, 2) AS subtotal_amount,
    lower(trim(payment_method, ' ')) AS payment_method,
    trim(shipping_address, ' ') AS shipping_address,
    created_at,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    quarter(order_date)::INT AS order_quarter,
    strftime(order_date, '%Y-%m') AS order_year_month, strftime(order_date, '%a') AS order_day_of_week,
    raw.order_status = 'delivered' AS is_completed,
    raw.order_status = 'cancelled' AS is_cancelled,
    (raw.discount_amount > 0) IS TRUE AS has_discount
FROM raw_orders AS raw
WHERE COLUMNS(['order_id', 'customer_id', 'order_date', 'created_at']) NOTNULL
    AND (raw.total_amount < 0) IS NOT TRUE
    AND lower(trim(raw.order_status, ' ')) IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'returned')
