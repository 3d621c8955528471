SELECT
    table_name, layer, row_count,
    count(check_name) AS checks_run,
    count(*) FILTER (status = 'fail') AS checks_failed,
    ifnull(sum(failures), 0)::BIGINT AS failures
FROM (VALUES
    ('stg_suppliers', 'silver', (SELECT count(*) FROM stg_suppliers)),
    ('stg_product_suppliers', 'silver', (SELECT count(*) FROM stg_product_suppliers)),
    ('stg_inventory_transactions', 'silver', (SELECT count(*) FROM stg_inventory_transactions)),
    ('stg_inventory_snapshots', 'silver', (SELECT count(*) FROM stg_inventory_snapshots)),
    ('dim_suppliers', 'gold', (SELECT count(*) FROM dim_suppliers)),
    ('fct_inventory_movements', 'gold', (SELECT count(*) FROM fct_inventory_movements)),
    ('dim_inventory_history', 'gold', (SELECT count(*) FROM dim_inventory_history)),
    ('rpt_inventory_health', 'gold', (SELECT count(*) FROM rpt_inventory_health)),
    ('rpt_supplier_performance', 'gold', (SELECT count(*) FROM rpt_supplier_performance)),
    ('rpt_inventory_anomalies', 'gold', (SELECT count(*) FROM rpt_inventory_anomalies))
) AS built(table_name, layer, row_count)
LEFT JOIN check_inventory_models USING (table_name)
GROUP BY ALL
