SELECT
    * EXCLUDE (reorder_point, reorder_quantity),
    quantity_available - quantity_on_hand + quantity_reserved AS difference
FROM raw_inventory_snapshots
WHERE product_id NOTNULL AND snapshot_date NOTNULL AND difference <> 0
