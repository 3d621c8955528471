SELECT DISTINCT ON (product_id) product_id, supplier_id, minimum_order_quantity
FROM stg_product_suppliers
WHERE is_primary_supplier
ORDER BY effective_date DESC NULLS LAST, product_supplier_id DESC
