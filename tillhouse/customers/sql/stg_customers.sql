SELECT * EXCLUDE (version_count, is_newest) FROM cleaned_customer_versions
