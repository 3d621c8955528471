SELECT * EXCLUDE (is_newest) FROM cleaned_product_versions WHERE is_newest
