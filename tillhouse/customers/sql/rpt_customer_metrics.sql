SELECT
    customer_segment, value_tier, activity_status, acquisition_channel,
    count(DISTINCT customer_id) AS customer_count,
    sum(COLUMNS(['total_orders', 'completed_orders', 'cancelled_orders']))::BIGINT,
    ifnull(100 * sum(completed_orders) / nullif(sum(total_orders), 0), 0)::DECIMAL(28, 9)::DECIMAL(18, 2)
        AS order_completion_rate_pct,
    ifnull(100 * sum(cancelled_orders) / nullif(sum(total_orders), 0), 0)::DECIMAL(28, 9)::DECIMAL(18, 2)
        AS order_cancellation_rate_pct,
    sum(lifetime_revenue)::DECIMAL(18, 2) AS total_revenue,
    avg(lifetime_revenue)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_customer_lifetime_value,
    avg(avg_order_value)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_order_value,
    quantile_cont(lifetime_revenue::DOUBLE, 0.25)::DECIMAL(28, 5)::DECIMAL(18, 2) AS revenue_p25,
    quantile_cont(lifetime_revenue::DOUBLE, 0.5)::DECIMAL(28, 5)::DECIMAL(18, 2) AS revenue_median,
    quantile_cont(lifetime_revenue::DOUBLE, 0.75)::DECIMAL(28, 5)::DECIMAL(18, 2) AS revenue_p75,
    quantile_cont(lifetime_revenue::DOUBLE, 0.9)::DECIMAL(28, 5)::DECIMAL(18, 2) AS revenue_p90,
    round(avg(customer_tenure_days))::BIGINT AS avg_tenure_days,
    round(avg(days_since_last_order))::BIGINT AS avg_days_since_last_order,
    avg(customer_age)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_customer_age,
    sum(orders_with_discount)::BIGINT AS total_orders_with_discount,
    sum(total_discounts_received)::DECIMAL(18, 2) AS total_discount_amount,
    avg(total_discounts_received)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_discount_per_customer,
    ifnull(100 * sum(orders_with_discount) / nullif(sum(total_orders), 0), 0)::DECIMAL(28, 9)::DECIMAL(18, 2)
        AS discount_usage_rate_pct,
    avg(100 * has_purchased::INT)::DECIMAL(28, 9)::DECIMAL(18, 2) AS pct_customers_purchased,
    avg(100 * has_cancelled_order::INT)::DECIMAL(28, 9)::DECIMAL(18, 2) AS pct_customers_with_cancellation,
    avg(100 * uses_discounts::INT)::DECIMAL(28, 9)::DECIMAL(18, 2) AS pct_customers_using_discounts
FROM dim_customers
GROUP BY ALL
