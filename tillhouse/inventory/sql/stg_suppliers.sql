SELECT
    * REPLACE (
        trim(supplier_name, ' ') AS supplier_name,
        lower(trim(contact_email, ' ')) AS contact_email,
        upper(trim(country, ' ')) AS country
    ),
    (contract_start_date <= DATE '2025-07-01') IS TRUE AND (contract_end_date < DATE '2025-07-01') IS NOT TRUE
        AS is_active_contract,
    (contract_end_date - DATE '2025-07-01')::INT AS contract_days_remaining,
    if(lead_time_days <= 7, 'fast', if(lead_time_days <= 14, 'medium', 'slow')) AS lead_time_category
FROM raw_suppliers
WHERE reliability_score >= 0 AND reliability_score <= 1
