-- The cleaned ledger as each of four monthly runs sees it. The last run sees everything.
SELECT * REPLACE (
    CASE
        WHEN transaction_type IN ('sale', 'damaged') THEN -abs(quantity)
        WHEN transaction_type IN ('restock', 'return') THEN abs(quantity)
        ELSE quantity
    END AS quantity
)
FROM (
    SELECT DISTINCT ON (run, transaction_id)
        run, raw.* EXCLUDE (loaded_at) REPLACE (lower(trim(transaction_type, ' ')) AS transaction_type)
    FROM raw_inventory_transactions AS raw
    JOIN (VALUES (1, DATE '2025-04-01'), (2, DATE '2025-05-01'), (3, DATE '2025-06-01'), (4, DATE 'infinity'))
        AS runs(run, day) ON loaded_at < day
    ORDER BY loaded_at DESC
)
WHERE product_id NOTNULL AND quantity NOTNULL AND transaction_date NOTNULL
