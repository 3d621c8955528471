SELECT
    product_id,
    count(DISTINCT supplier_id) AS supplier_count,
    supplier_count = 1 AS is_single_sourced,
    if(is_single_sourced, max(supplier_id), NULL) AS sole_supplier_id
FROM current_products LEFT JOIN stg_product_suppliers USING (product_id)
GROUP BY product_id
