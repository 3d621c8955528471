WITH ranked AS (
    SELECT
        product_id,
        date_trunc('month', order_date)::DATE AS month_start,
        sum(ifnull(line_total_after_discount, 0))::DECIMAL(18, 2) AS net_revenue,
        rank() OVER (PARTITION BY month_start ORDER BY net_revenue DESC) AS revenue_rank
    FROM fct_order_items
    WHERE is_completed
    GROUP BY 1, 2
)
SELECT
    this.*,
    earlier.revenue_rank - this.revenue_rank AS rank_change,
    (this.net_revenue - earlier.net_revenue)::DECIMAL(18, 2) AS revenue_change
FROM ranked AS this LEFT JOIN ranked AS earlier
    ON earlier.product_id = this.product_id AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
