SELECT
    'running_out' AS list_name, row_number() OVER (ORDER BY days_of_supply, product_id) AS list_position,
    product_id AS entity_id, snapshot_date AS event_date, days_of_supply::DECIMAL(18, 2) AS score
FROM rpt_inventory_health
WHERE days_of_supply < 7
UNION ALL
SELECT
    'supplier_margins', row_number() OVER (ORDER BY avg_margin_percentage DESC NULLS LAST, supplier_id),
    supplier_id, NULL, avg_margin_percentage
FROM rpt_supplier_performance
UNION ALL
SELECT
    'newest_anomalies', row_number() OVER (ORDER BY transaction_date DESC, transaction_id),
    transaction_id, transaction_date, quantity::DECIMAL(18, 2)
FROM rpt_inventory_anomalies
UNION ALL
SELECT
    'product_history', row_number() OVER (ORDER BY valid_from, snapshot_id),
    snapshot_id, valid_from, quantity_on_hand::DECIMAL(18, 2)
FROM dim_inventory_history
WHERE product_id = (SELECT min(product_id) FROM dim_inventory_history)
