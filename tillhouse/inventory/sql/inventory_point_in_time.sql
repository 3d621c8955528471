SELECT
    order_item_id, line.product_id, order_date,
    snapshot_id, valid_from, valid_to, quantity_on_hand, quantity_available, inventory_health
FROM fct_order_items AS line
ASOF LEFT JOIN (
    SELECT DISTINCT ON (product_id, snapshot_date) * FROM dim_inventory_history ORDER BY snapshot_id DESC
) AS history ON history.product_id = line.product_id AND order_date >= valid_from
