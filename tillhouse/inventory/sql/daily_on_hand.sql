SELECT DISTINCT ON (product_id, snapshot_date) product_id, snapshot_date, quantity_on_hand
FROM raw_inventory_snapshots
WHERE product_id NOTNULL AND snapshot_date NOTNULL AND quantity_on_hand NOTNULL
ORDER BY snapshot_id DESC
