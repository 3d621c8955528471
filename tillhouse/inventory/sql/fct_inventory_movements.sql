SELECT
    transaction_id, movement.product_id, product_name, product_category, brand,
    transaction_type, transaction_date, quantity, unit_cost, is_inbound, order_number, running_inventory_balance,
    supplier_id, supplier_name, lead_time_days,
    (quantity * unit_cost)::DECIMAL(18, 2) AS inventory_value_change,
    row_number() OVER (PARTITION BY movement.product_id ORDER BY transaction_date DESC, transaction_id DESC)
        AS transaction_recency_rank
FROM stg_inventory_transactions AS movement
LEFT JOIN current_products USING (product_id)
LEFT JOIN primary_links AS link ON link.product_id = if(transaction_type = 'restock', movement.product_id, NULL)
LEFT JOIN stg_suppliers USING (supplier_id)
