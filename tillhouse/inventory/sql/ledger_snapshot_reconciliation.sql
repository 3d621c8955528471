SELECT
    snapshot_id, snapshot.product_id, snapshot_date, quantity_on_hand,
    ifnull(running_inventory_balance, 0) AS ledger_balance,
    quantity_on_hand - ledger_balance AS difference,
    CASE sign(difference)
        WHEN 0 THEN 'match' WHEN 1 THEN 'surplus' WHEN -1 THEN 'shortage' ELSE 'uncounted'
    END AS match_status
FROM raw_inventory_snapshots AS snapshot
ASOF LEFT JOIN (
    SELECT DISTINCT ON (product_id, transaction_date) * FROM stg_inventory_transactions ORDER BY transaction_id DESC
) AS closing ON closing.product_id = snapshot.product_id AND snapshot_date >= transaction_date
WHERE snapshot.product_id NOTNULL AND snapshot_date NOTNULL
