WITH ordered AS (
    SELECT order_id, product_id, sum(quantity) AS units
    FROM stg_order_items
    WHERE order_id IN (
        SELECT order_id FROM stg_orders
        WHERE order_status IN ('shipped', 'delivered', 'returned') AND order_date >= DATE '2024-07-01'
    )
    GROUP BY ALL
), booked AS (
    SELECT order_number AS order_id, product_id, -sum(quantity) AS units
    FROM stg_inventory_transactions
    WHERE transaction_type = 'sale' AND order_number NOTNULL
    GROUP BY ALL
)
SELECT
    order_id, product_id,
    ifnull(ordered.units, 0)::BIGINT AS ordered_units,
    ifnull(booked.units, 0)::BIGINT AS booked_units,
    if(booked_units = 0, 'not_booked', if(ordered_units = 0, 'not_ordered', 'quantity_differs')) AS match_status
FROM ordered FULL JOIN booked USING (order_id, product_id)
WHERE ordered_units <> booked_units
