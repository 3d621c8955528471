-- The stockouts of one spell share the date of the next count that has stock.
WITH counts AS (
    SELECT DISTINCT ON (product_id, snapshot_date) *
    FROM raw_inventory_snapshots
    WHERE product_id NOTNULL AND snapshot_date NOTNULL AND quantity_available NOTNULL
    ORDER BY snapshot_id DESC
)
SELECT
    empty.product_id,
    min(empty.snapshot_date) AS spell_start,
    count(*) AS snapshot_count,
    stocked.snapshot_date AS ended_on,
    (ifnull(ended_on, DATE '2025-07-01') - spell_start)::INT AS duration_days
FROM (SELECT * FROM counts WHERE quantity_available = 0) AS empty
ASOF LEFT JOIN (SELECT * FROM counts WHERE quantity_available <> 0) AS stocked
    ON stocked.product_id = empty.product_id AND empty.snapshot_date < stocked.snapshot_date
GROUP BY empty.product_id, stocked.snapshot_date
