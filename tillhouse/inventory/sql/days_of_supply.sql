SELECT DISTINCT ON (product_id)
    product_id, snapshot_date, quantity_available, ifnull(avg_daily_units, 0) AS avg_daily_units, days_of_supply
FROM stg_inventory_snapshots LEFT JOIN sales_velocity USING (product_id)
ORDER BY snapshot_date DESC, snapshot_id DESC
