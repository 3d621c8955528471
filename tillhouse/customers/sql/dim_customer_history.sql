WITH counted AS (
    SELECT *, '[^\t-\r -&(-/:-@\[-`{-~]+|[\t-\r -&(-/:-@\[-`{-~]' AS word
    FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_csv_load)
    WHERE customer_id NOTNULL AND updated_at NOTNULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, updated_at::DATE
        ORDER BY updated_at DESC, file_name DESC, line_no DESC, first_name DESC, last_name DESC, email DESC, phone DESC,
            date_of_birth DESC, created_at DESC, customer_lifetime_value DESC, acquisition_channel DESC
    )
), cleaned AS (
    SELECT
        customer_id,
        array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(first_name, ' '), word)], '')
            AS first_name,
        array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(last_name, ' '), word)], '')
            AS last_name,
        lower(trim(email, ' ')) AS email,
        regexp_replace(phone, '\D', '', 'g') AS phone_clean,
        lower(acquisition_channel) AS acquisition_channel,
        loyalty_points,
        updated_at::DATE AS valid_from
    FROM counted
), changes AS (
    SELECT *, [first_name, last_name, email, phone_clean, acquisition_channel, loyalty_points::VARCHAR] AS details
    FROM cleaned
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    * EXCLUDE (details),
    ifnull(lead(valid_from) OVER in_time - 1, DATE '9999-12-31') AS valid_to,
    lead(valid_from) OVER in_time ISNULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
