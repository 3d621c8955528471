WITH costs AS (
    SELECT
        *,
        (100 * unit_cost)::HUGEINT AS cents,
        count(cents) OVER product AS n,
        sum(cents) OVER product AS total,
        sum(cents * cents) OVER product AS squares
    FROM stg_inventory_transactions
    WINDOW product AS (PARTITION BY product_id)
)
SELECT 'large_adjustment' AS rule_name, transaction_id AS source_id, product_id, transaction_date AS event_date
FROM stg_inventory_transactions AS movement
WHERE transaction_type = 'adjustment' AND 10 * abs(quantity) > (
    SELECT avg(quantity_on_hand) FROM stg_inventory_snapshots WHERE product_id = movement.product_id
)
UNION ALL
SELECT 'off_day_activity', transaction_id, product_id, transaction_date
FROM stg_inventory_transactions
WHERE isodow(transaction_date) >= 6 OR strftime(transaction_date, '%m-%d') IN ('01-01', '07-04', '12-25')
UNION ALL
SELECT 'unusual_cost', transaction_id, product_id, transaction_date
FROM costs
WHERE (n * cents - total) * (n * cents - total) * (n - 1) > 9 * n * (n * squares - total * total)
UNION ALL
SELECT 'negative_inventory', snapshot_id, product_id, snapshot_date
FROM stg_inventory_snapshots
WHERE quantity_on_hand < 0
UNION ALL
SELECT 'rapid_depletion', snapshot_id, product_id, snapshot_date
FROM stg_inventory_snapshots
WINDOW by_date AS (PARTITION BY product_id ORDER BY snapshot_date, snapshot_id)
QUALIFY lag(quantity_on_hand) OVER by_date > 0
    AND quantity_on_hand < lag(quantity_on_hand) OVER by_date / 2
    AND snapshot_date - lag(snapshot_date) OVER by_date <= 7
