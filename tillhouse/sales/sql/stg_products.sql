SELECT * EXCLUDE (version_count, is_newest) FROM cleaned_product_versions
