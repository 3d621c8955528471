-- Complete accounts, cleaned, each marked with whether it is the newest raw row of its id.
SELECT
    customer_id,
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
    version_count, is_newest
FROM (
    SELECT
        *,
        '[^\t-\r -&(-/:-@\[-`{-~]+|[\t-\r -&(-/:-@\[-`{-~]' AS word,
        count(*) OVER (PARTITION BY customer_id) AS version_count,
        1 = row_number() OVER (
            PARTITION BY customer_id
            ORDER BY updated_at DESC, first_name DESC, last_name DESC, email DESC, phone DESC, date_of_birth DESC,
                created_at DESC, customer_lifetime_value DESC, acquisition_channel DESC
        ) AS is_newest
    FROM raw_customers
) AS account
WHERE account.customer_id NOTNULL AND account.email NOTNULL AND account.created_at NOTNULL
