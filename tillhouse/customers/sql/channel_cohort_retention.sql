WITH purchases AS (
    SELECT
        acquisition_channel, customer_id, order_date, total_amount,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM stg_orders JOIN current_customers USING (customer_id)
    WHERE order_status <> 'cancelled'
), sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY acquisition_channel, cohort_month) AS cohort_size
    FROM purchases
)
SELECT
    acquisition_channel, cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    (100 * active_customers / cohort_size)::DECIMAL(28, 9)::DECIMAL(18, 2) AS retention_pct,
    sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM sized
GROUP BY 1, 2, 3, 4
