SELECT
    product_id, cost,
    ifnull(sum(quantity) FILTER (order_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'), 0)::BIGINT
        AS annual_demand,
    if(cost > 0, sqrt(2 * annual_demand * 50 / (0.25 * cost)), NULL) AS eoq
FROM current_products LEFT JOIN fct_order_items USING (product_id)
GROUP BY product_id, cost
