SELECT
    order_item_id, order_id, product_id, quantity,
    ifnull(COLUMNS(['unit_price', 'line_total', 'discount_applied']), 0),
    ifnull(quantity * raw.unit_price, 0)::DECIMAL(18, 2) AS calculated_line_total,
    (base - discount)::DECIMAL(18, 2) AS line_total_after_discount,
    if(base > 0, 100 * discount / base, 0)::DECIMAL(28, 9)::DECIMAL(18, 2) AS discount_percentage,
    discount > 0 AS has_discount,
    created_at
FROM (
    SELECT *, ifnull(line_total, quantity * unit_price) AS base, ifnull(discount_applied, 0) AS discount
    FROM raw_order_items
) AS raw
WHERE COLUMNS(['order_item_id', 'order_id', 'product_id']) NOTNULL
    AND quantity > 0 AND (raw.unit_price < 0 OR raw.line_total < 0) IS NOT TRUE
