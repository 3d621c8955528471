SELECT * FROM stg_orders
QUALIFY is_completed AND 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY created_at DESC, is_completed DESC, total_amount DESC, order_date DESC, customer_id DESC
)
