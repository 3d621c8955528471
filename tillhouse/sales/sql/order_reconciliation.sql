SELECT
    order_id,
    count(subtotal_amount) AS header_count,
    count(line_total) AS line_count,
    max(subtotal_amount) AS header_subtotal,
    sum(line_total)::DECIMAL(18, 2) AS lines_subtotal,
    (header_subtotal - lines_subtotal)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN header_count = 0 THEN 'no_header' WHEN header_count > 1 THEN 'repeated_header'
        WHEN line_count = 0 THEN 'no_lines' WHEN difference <> 0 THEN 'mismatch' ELSE 'match'
    END AS match_status
FROM (SELECT * FROM stg_orders UNION ALL BY NAME SELECT * FROM stg_order_items)
GROUP BY order_id
