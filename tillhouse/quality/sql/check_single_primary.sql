SELECT product_id, count(*) FILTER (is_primary_supplier) AS primary_count
FROM stg_product_suppliers
GROUP BY ALL
HAVING primary_count > 1
