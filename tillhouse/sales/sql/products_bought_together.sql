WITH basket_items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held_by, count(DISTINCT order_id) OVER () AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM fct_order_items WHERE is_completed)
)
SELECT
    one.product_id,
    other.product_id AS other_product_id,
    count(*) AS pair_orders,
    max(one.held_by) AS product_orders,
    max(other.held_by) AS other_orders,
    pair_orders / max(one.baskets) AS support,
    pair_orders / product_orders AS confidence,
    confidence / (other_orders / max(one.baskets)) AS lift
FROM basket_items AS one JOIN basket_items AS other USING (order_id)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id
HAVING count(*) >= 3
