SELECT
    transaction_id,
    held.* EXCLUDE (lookback, transaction_id),
    CASE
        WHEN held.product_id ISNULL THEN 'missing'
        WHEN fresh.product_id ISNULL THEN 'extra'
        WHEN (held.product_id, held.transaction_type, held.quantity, held.unit_cost, held.transaction_date)
            IS DISTINCT FROM
            (fresh.product_id, fresh.transaction_type, fresh.quantity, fresh.unit_cost, fresh.transaction_date)
            THEN 'stale'
        ELSE 'current'
    END AS refresh_state
FROM (SELECT * FROM movements_after_merges WHERE lookback = 14) AS held
FULL JOIN stg_inventory_transactions AS fresh USING (transaction_id)
