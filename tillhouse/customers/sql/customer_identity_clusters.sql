WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || email AS contact FROM current_customers WHERE email <> ''
    UNION ALL
    SELECT customer_id, 'phone ' || phone_clean FROM current_customers WHERE trim(phone_clean, '0') <> ''
), labels(customer_id, person_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM current_customers
    UNION ALL
    -- Accounts whose label has just fallen offer it to the other holders of their contacts.
    SELECT holder.customer_id, min(offer.person_id)
    FROM (
        SELECT contact, min(person_id) AS person_id FROM labels JOIN contacts USING (customer_id) GROUP BY contact
    ) AS offer
    JOIN contacts AS holder USING (contact)
    JOIN recurring.labels AS known ON known.customer_id = holder.customer_id
    WHERE offer.person_id < known.person_id
    GROUP BY holder.customer_id
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS account_count FROM labels
