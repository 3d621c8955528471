SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('stg_suppliers', 'supplier_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_suppliers GROUP BY supplier_id HAVING count(supplier_id) > 1))),
    ('stg_suppliers', 'supplier_id', 'not_null',
        (SELECT count(*) FROM stg_suppliers WHERE supplier_id ISNULL)),
    ('stg_product_suppliers', 'product_supplier_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_product_suppliers
            GROUP BY product_supplier_id HAVING count(product_supplier_id) > 1))),
    ('stg_product_suppliers', 'product_supplier_id', 'not_null',
        (SELECT count(*) FROM stg_product_suppliers WHERE product_supplier_id ISNULL)),
    ('stg_inventory_transactions', 'transaction_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_inventory_transactions
            GROUP BY transaction_id HAVING count(transaction_id) > 1))),
    ('stg_inventory_transactions', 'transaction_id', 'not_null',
        (SELECT count(*) FROM stg_inventory_transactions WHERE transaction_id ISNULL)),
    ('stg_inventory_snapshots', 'snapshot_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_inventory_snapshots
            GROUP BY snapshot_id HAVING count(snapshot_id) > 1))),
    ('stg_inventory_snapshots', 'snapshot_id', 'not_null',
        (SELECT count(*) FROM stg_inventory_snapshots WHERE snapshot_id ISNULL)),
    ('dim_suppliers', 'supplier_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_suppliers GROUP BY supplier_id HAVING count(supplier_id) > 1))),
    ('dim_suppliers', 'supplier_id', 'not_null',
        (SELECT count(*) FROM dim_suppliers WHERE supplier_id ISNULL)),
    ('fct_inventory_movements', 'transaction_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fct_inventory_movements
            GROUP BY transaction_id HAVING count(transaction_id) > 1))),
    ('fct_inventory_movements', 'transaction_id', 'not_null',
        (SELECT count(*) FROM fct_inventory_movements WHERE transaction_id ISNULL)),
    ('dim_inventory_history', 'inventory_sk', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_inventory_history
            GROUP BY inventory_sk HAVING count(inventory_sk) > 1))),
    ('dim_inventory_history', 'inventory_sk', 'not_null',
        (SELECT count(*) FROM dim_inventory_history WHERE inventory_sk ISNULL)),
    ('rpt_inventory_health', 'product_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM rpt_inventory_health GROUP BY product_id HAVING count(product_id) > 1))),
    ('rpt_inventory_health', 'product_id', 'not_null',
        (SELECT count(*) FROM rpt_inventory_health WHERE product_id ISNULL)),
    ('rpt_supplier_performance', 'supplier_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM rpt_supplier_performance
            GROUP BY supplier_id HAVING count(supplier_id) > 1))),
    ('rpt_supplier_performance', 'supplier_id', 'not_null',
        (SELECT count(*) FROM rpt_supplier_performance WHERE supplier_id ISNULL)),
    ('rpt_inventory_anomalies', 'transaction_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM rpt_inventory_anomalies
            GROUP BY transaction_id HAVING count(transaction_id) > 1))),
    ('rpt_inventory_anomalies', 'transaction_id', 'not_null',
        (SELECT count(*) FROM rpt_inventory_anomalies WHERE transaction_id ISNULL)),
    ('stg_inventory_transactions', 'transaction_type', 'accepted_values',
        (SELECT count(DISTINCT transaction_type) FROM stg_inventory_transactions
        WHERE transaction_type NOT IN ('restock', 'sale', 'adjustment', 'return', 'damaged'))),
    ('stg_inventory_transactions', 'product_id', 'relationships',
        (SELECT count(product_id) FROM stg_inventory_transactions ANTI JOIN stg_products USING (product_id))),
    ('stg_inventory_snapshots', 'product_id', 'relationships',
        (SELECT count(product_id) FROM stg_inventory_snapshots ANTI JOIN stg_products USING (product_id))),
    ('stg_product_suppliers', 'product_id', 'single_primary',
        (SELECT count(*) FROM check_single_primary)),
    ('stg_inventory_snapshots', 'quantity_available', 'expression',
        (SELECT count(*) FROM check_expression)),
    ('stg_inventory_snapshots', 'snapshot_date', 'recency',
        (SELECT count(*) FROM check_recency WHERE product_id ISNULL AND is_stale))
) AS outcomes(table_name, column_name, check_name, failures)
