SELECT
    order_item_id, line.product_id, order_date, estimated_profit,
    unit_cost AS historical_unit_cost,
    (line_total_after_discount - line.quantity * unit_cost)::DECIMAL(18, 2) AS historical_profit,
    (historical_profit - estimated_profit)::DECIMAL(18, 2) AS profit_difference
FROM fct_order_items AS line
ASOF LEFT JOIN (
    SELECT DISTINCT ON (product_id, transaction_date) *
    FROM stg_inventory_transactions
    WHERE transaction_type = 'restock' AND unit_cost NOTNULL
    ORDER BY transaction_id DESC
) AS restock ON restock.product_id = line.product_id AND order_date >= transaction_date
