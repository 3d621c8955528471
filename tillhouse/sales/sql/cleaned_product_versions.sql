-- Products on sale, cleaned, each marked with whether it is the newest raw row of its id.
SELECT
    product_id,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(product_name, ' '), word)], '')
        AS product_name,
    replace(lower(COLUMNS(['product_category', 'product_subcategory'])), ' ', '_'),
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(brand, ' '), word)], '') AS brand,
    sku, price, cost,
    (100 * (price - cost) / price)::DECIMAL(28, 9)::DECIMAL(18, 2) AS profit_margin_pct,
    (price - cost)::DECIMAL(18, 2) AS profit_amount,
    if(price < 50, 'budget', if(price <= 150, 'mid_range', 'premium')) AS price_category,
    created_at, updated_at, is_active,
    (DATE '2025-07-01' - created_at::DATE)::INT AS days_since_created,
    version_count, is_newest
FROM (
    SELECT
        *,
        '[^\t-\r -&(-/:-@\[-`{-~]+|[\t-\r -&(-/:-@\[-`{-~]' AS word,
        count(*) OVER (PARTITION BY product_id) AS version_count,
        1 = row_number() OVER (
            PARTITION BY product_id
            ORDER BY updated_at DESC, product_name DESC, product_category DESC, product_subcategory DESC, brand DESC,
                price DESC, cost DESC, sku DESC, is_active DESC, created_at DESC
        ) AS is_newest
    FROM raw_products
)
WHERE is_active AND price > 0 AND product_id NOTNULL AND cost NOTNULL
