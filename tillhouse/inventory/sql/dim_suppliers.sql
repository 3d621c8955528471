SELECT
    *,
    (DATE '2025-07-01' - contract_start_date)::INT AS days_as_supplier,
    if(is_preferred, if(reliability_score > 0.9, 'platinum', 'gold'), if(reliability_score > 0.85, 'gold', 'silver'))
        AS supplier_tier
FROM stg_suppliers AS vendor, LATERAL (
    SELECT
        count(DISTINCT product_id) AS total_products_supplied,
        avg(margin_percentage)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_margin_percentage
    FROM stg_product_suppliers AS link
    WHERE link.supplier_id = vendor.supplier_id
)
