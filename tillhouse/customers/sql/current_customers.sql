SELECT * EXCLUDE (is_newest) FROM cleaned_customer_versions WHERE is_newest
