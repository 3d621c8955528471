SELECT * EXCLUDE (n, total, squares), 'Large Transaction Anomaly' AS anomaly_type
FROM stg_inventory_transactions JOIN (
    SELECT
        product_id,
        avg(abs(quantity)) AS avg_transaction_size,
        stddev_samp(abs(quantity)) AS stddev_transaction_size,
        count(*) AS n, sum(abs(quantity)) AS total, sum(quantity * quantity) AS squares
    FROM stg_inventory_transactions
    GROUP BY ALL
) USING (product_id)
WHERE n * abs(quantity) > total
    AND (n * abs(quantity) - total) * (n * abs(quantity) - total) * (n - 1) > 9 * n * (n * squares - total * total)
