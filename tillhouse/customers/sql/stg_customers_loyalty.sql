SELECT
    file_name, line_no, customer_id,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(first_name, ' '), word)], '')
        AS first_name,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(last_name, ' '), word)], '')
        AS last_name,
    lower(trim(email, ' ')) AS email,
    regexp_replace(phone, '\D', '', 'g') AS phone_clean,
    date_of_birth, created_at, updated_at,
    ifnull(customer_lifetime_value, 0) AS customer_lifetime_value,
    lower(acquisition_channel) AS acquisition_channel,
    (2025 - year(date_of_birth))::INT AS customer_age,
    (DATE '2025-07-01' - created_at::DATE)::INT AS days_since_signup,
    loyalty_points
FROM (SELECT *, '[^\t-\r -&(-/:-@\[-`{-~]+|[\t-\r -&(-/:-@\[-`{-~]' AS word FROM customer_csv_load) AS account
WHERE account.customer_id NOTNULL AND account.email NOTNULL AND account.created_at NOTNULL
