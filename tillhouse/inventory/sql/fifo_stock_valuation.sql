-- Every unit that ever left takes the place of the oldest unit received.
WITH receipts AS (
    SELECT *, least(
        quantity,
        sum(greatest(quantity, 0)) OVER (PARTITION BY product_id ORDER BY transaction_date, transaction_id)
            + sum(least(quantity, 0)) OVER (PARTITION BY product_id)
    ) AS remaining
    FROM stg_inventory_transactions
)
SELECT
    product_id,
    sum(remaining)::BIGINT AS units_in_stock,
    ifnull(sum(remaining) FILTER (unit_cost ISNULL), 0)::BIGINT AS uncosted_units,
    ifnull(sum(remaining::BIGINT * unit_cost), 0)::DECIMAL(18, 2) AS stock_value,
    min(transaction_date) AS oldest_receipt_date,
    sum(remaining * (DATE '2025-07-01' - transaction_date)) / sum(remaining) AS avg_age_days
FROM receipts
WHERE remaining > 0
GROUP BY ALL
