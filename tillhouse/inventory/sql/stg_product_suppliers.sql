SELECT
    link.*,
    price AS retail_price,
    (price - unit_cost)::DECIMAL(18, 2) AS cost_variance_from_retail,
    (100 * (price - unit_cost) / price)::DECIMAL(28, 9)::DECIMAL(18, 2) AS margin_percentage,
    (unit_cost > price) IS TRUE AS is_cost_above_retail
FROM raw_product_suppliers AS link JOIN current_products USING (product_id) JOIN stg_suppliers USING (supplier_id)
