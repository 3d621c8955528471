SELECT
    * EXCLUDE (lookback, last_run),
    (quantity * unit_cost)::DECIMAL(18, 2) AS inventory_value_change,
    last_run,
    row_number() OVER (PARTITION BY product_id ORDER BY transaction_date DESC, transaction_id DESC)
        AS transaction_recency_rank
FROM movements_after_merges
WHERE lookback = 0
