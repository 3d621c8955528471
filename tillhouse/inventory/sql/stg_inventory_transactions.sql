SELECT
    * EXCLUDE (run),
    (quantity * unit_cost)::DECIMAL(18, 2) AS transaction_value,
    (transaction_type IN ('restock', 'return')) IS TRUE AS is_inbound,
    if(regexp_full_match(reference_id, ' *[Oo][Rr][Dd]-\d{1,18} *'),
        try_cast(trim(reference_id)[5:] AS BIGINT), NULL) AS order_number,
    sum(quantity) OVER (PARTITION BY product_id ORDER BY transaction_date, transaction_id)::BIGINT
        AS running_inventory_balance
FROM ledger_at_each_run
WHERE run = 4
