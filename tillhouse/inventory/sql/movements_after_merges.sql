-- The merge target after four runs, once for each look-back.
WITH seen AS (
    SELECT
        unnest([0, 14]) AS lookback, transaction_id, product_id, transaction_type, quantity, unit_cost,
        transaction_date, run AS last_run
    FROM ledger_at_each_run
), after_1 AS (
    SELECT * FROM seen WHERE last_run = 1
), after_2 AS (
    SELECT DISTINCT ON (lookback, transaction_id) * FROM (
        SELECT * FROM after_1
        UNION ALL
        SELECT * FROM seen WHERE last_run = 2 AND (
            transaction_date + lookback <= (SELECT max(transaction_date) FROM after_1 WHERE lookback = seen.lookback)
        ) IS NOT TRUE
    ) ORDER BY last_run DESC
), after_3 AS (
    SELECT DISTINCT ON (lookback, transaction_id) * FROM (
        SELECT * FROM after_2
        UNION ALL
        SELECT * FROM seen WHERE last_run = 3 AND (
            transaction_date + lookback <= (SELECT max(transaction_date) FROM after_2 WHERE lookback = seen.lookback)
        ) IS NOT TRUE
    ) ORDER BY last_run DESC
)
SELECT DISTINCT ON (lookback, transaction_id) * FROM (
    SELECT * FROM after_3
    UNION ALL
    SELECT * FROM seen WHERE last_run = 4 AND (
        transaction_date + lookback <= (SELECT max(transaction_date) FROM after_3 WHERE lookback = seen.lookback)
    ) IS NOT TRUE
) ORDER BY last_run DESC
