SELECT
    supplier_id, supplier_name, supplier_tier, total_products_supplied,
    ifnull(restocked, 0)::DECIMAL(18, 2) AS total_inventory_value,
    avg_margin_percentage,
    ifnull(stockouts, 0) AS stockout_count,
    reliability_score AS on_time_score,
    rank() OVER (ORDER BY total_inventory_value DESC) AS value_rank,
    (avg_margin_percentage - avg(avg_margin_percentage) OVER ())::DECIMAL(28, 9)::DECIMAL(18, 2) AS margin_vs_average
FROM dim_suppliers
LEFT JOIN (
    SELECT supplier_id, sum(inventory_value_change) AS restocked FROM fct_inventory_movements GROUP BY ALL
) USING (supplier_id)
LEFT JOIN (
    SELECT supplier_id, count(DISTINCT snapshot_id) AS stockouts
    FROM stg_product_suppliers JOIN stg_inventory_snapshots USING (product_id)
    WHERE is_stockout
    GROUP BY ALL
) USING (supplier_id)
