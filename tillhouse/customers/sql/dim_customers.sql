SELECT
    customer_id, email, first_name, last_name,
    first_name || ' ' || last_name AS full_name,
    phone_clean AS phone, date_of_birth, customer_age, acquisition_channel,
    created_at AS account_created_at, days_since_signup AS customer_tenure_days,
    history.*,
    CASE
        WHEN total_orders = 0 THEN 'never_purchased' WHEN total_orders = 1 THEN 'one_time'
        WHEN total_orders <= 5 THEN 'occasional' WHEN total_orders <= 10 THEN 'regular' ELSE 'champion'
    END AS customer_segment,
    CASE
        WHEN lifetime_revenue = 0 THEN 'no_value' WHEN lifetime_revenue < 100 THEN 'low_value'
        WHEN lifetime_revenue < 500 THEN 'medium_value' WHEN lifetime_revenue < 1000 THEN 'high_value' ELSE 'vip'
    END AS value_tier,
    CASE
        WHEN days_since_last_order ISNULL THEN 'never_ordered' WHEN days_since_last_order <= 30 THEN 'active'
        WHEN days_since_last_order <= 90 THEN 'at_risk' ELSE 'churned'
    END AS activity_status,
    total_orders > 0 AS has_purchased,
    cancelled_orders > 0 AS has_cancelled_order,
    orders_with_discount > 0 AS uses_discounts
FROM stg_customers AS account, LATERAL (
    SELECT
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT order_id) FILTER (is_completed) AS completed_orders,
        count(DISTINCT order_id) FILTER (is_cancelled) AS cancelled_orders,
        ifnull(sum(total_amount), 0)::DECIMAL(18, 2) AS lifetime_revenue,
        ifnull(avg(total_amount), 0)::DECIMAL(28, 11)::DECIMAL(22, 6) AS avg_order_value,
        min(order_date) AS first_order_date,
        max(order_date) AS most_recent_order_date,
        (DATE '2025-07-01' - max(order_date))::INT AS days_since_last_order,
        count(*) FILTER (has_discount) AS orders_with_discount,
        ifnull(sum(discount_amount), 0)::DECIMAL(18, 2) AS total_discounts_received
    FROM stg_orders AS placed
    WHERE placed.customer_id = account.customer_id
) AS history
