SELECT
    md5(product_id || '-' || snapshot_date) AS inventory_sk,
    snapshot_id, product_id, snapshot_date, quantity_on_hand, quantity_available, inventory_health,
    snapshot_date AS valid_from,
    lead(snapshot_date - 1, 1, DATE '9999-12-31') OVER by_date AS valid_to,
    lead(false, 1, true) OVER by_date AS is_current
FROM stg_inventory_snapshots
WINDOW by_date AS (PARTITION BY product_id ORDER BY snapshot_date, snapshot_id)
