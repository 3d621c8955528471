WITH subtrees AS (
    SELECT top.category_id, top.depth, count(*) AS subtree_size, unnest(list(DISTINCT category_slug)) AS slug
    FROM category_hierarchy AS top
    JOIN category_hierarchy AS member ON starts_with(member.id_path || '/', top.id_path || '/')
    JOIN dim_categories ON dim_categories.category_id = member.category_id
    GROUP BY 1, 2
)
SELECT
    category_id, depth, subtree_size,
    count(DISTINCT order_id) AS total_orders,
    ifnull(sum(quantity), 0)::BIGINT AS total_units_sold,
    ifnull(sum(line_total), 0)::DECIMAL(18, 2) AS total_revenue
FROM subtrees
LEFT JOIN (SELECT * FROM stg_order_items JOIN current_products USING (product_id)) ON product_category = slug
GROUP BY ALL
