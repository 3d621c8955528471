SELECT
    order_year_month,
    count(*) AS order_rows,
    count(*) FILTER (version > 1) AS surplus_rows,
    sum(total_amount)::DECIMAL(18, 2) AS reported_revenue,
    sum(if(version > 1, total_amount, 0))::DECIMAL(18, 2) AS overstated_revenue,
    (100 * overstated_revenue / nullif(reported_revenue, 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS overstated_pct
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, order_year_month DESC, total_amount DESC)
            AS version
    FROM stg_orders
)
GROUP BY order_year_month
