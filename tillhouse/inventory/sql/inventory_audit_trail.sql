SELECT
    transaction_id,
    if(was.run ISNULL, 'inserted', if(now.run ISNULL, 'deleted', 'updated')) AS change_type,
    if(change_type = 'updated', concat_ws(
        ',',
        if(was.product_id <> now.product_id, 'product_id', NULL),
        if(was.transaction_type IS DISTINCT FROM now.transaction_type, 'transaction_type', NULL),
        if(was.quantity <> now.quantity, 'quantity', NULL),
        if(was.unit_cost IS DISTINCT FROM now.unit_cost, 'unit_cost', NULL),
        if(was.transaction_date <> now.transaction_date, 'transaction_date', NULL)
    ), NULL) AS changed_columns,
    was.quantity AS old_quantity, now.quantity AS new_quantity,
    was.transaction_date AS old_date, now.transaction_date AS new_date
FROM (SELECT * FROM ledger_at_each_run WHERE run = 2) AS was
FULL JOIN (SELECT * FROM ledger_at_each_run WHERE run = 4) AS now USING (transaction_id)
WHERE changed_columns IS DISTINCT FROM ''
