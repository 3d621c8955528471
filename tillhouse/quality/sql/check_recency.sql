SELECT
    product_id,
    max(snapshot_date) AS newest_date,
    (DATE '2025-07-01' - newest_date)::INT AS age_days,
    ifnull(age_days > 14, true) AS is_stale
FROM raw_inventory_snapshots
WHERE product_id NOTNULL AND snapshot_date NOTNULL
GROUP BY ROLLUP (product_id)
