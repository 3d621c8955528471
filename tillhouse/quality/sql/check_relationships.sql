SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_orders', 'customer_id', child.customer_id
        FROM raw_orders AS child ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_order_items', 'order_id', child.order_id
        FROM raw_order_items AS child ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_order_items', 'product_id', child.product_id
        FROM raw_order_items AS child ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_categories', 'parent_category_id', child.parent_category_id
        FROM raw_categories AS child ANTI JOIN raw_categories AS parent ON parent.category_id = child.parent_category_id
    UNION ALL SELECT 'raw_reviews', 'product_id', child.product_id
        FROM raw_reviews AS child ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_reviews', 'customer_id', child.customer_id
        FROM raw_reviews AS child ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_product_suppliers', 'product_id', child.product_id
        FROM raw_product_suppliers AS child ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_product_suppliers', 'supplier_id', child.supplier_id
        FROM raw_product_suppliers AS child ANTI JOIN raw_suppliers USING (supplier_id)
    UNION ALL SELECT 'raw_inventory_transactions', 'product_id', child.product_id
        FROM raw_inventory_transactions AS child ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_inventory_snapshots', 'product_id', child.product_id
        FROM raw_inventory_snapshots AS child ANTI JOIN raw_products USING (product_id)
) AS orphans(table_name, column_name, missing_id)
WHERE missing_id NOTNULL
GROUP BY ALL
