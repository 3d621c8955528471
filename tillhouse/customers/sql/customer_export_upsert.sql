SELECT * EXCLUDE (file_name, line_no, reject_reason), file_name AS source_file
FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_csv_load)
WHERE customer_id NOTNULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, file_name DESC, line_no DESC, first_name DESC, last_name DESC, email DESC, phone DESC,
        date_of_birth DESC, created_at DESC, customer_lifetime_value DESC, acquisition_channel DESC
)
