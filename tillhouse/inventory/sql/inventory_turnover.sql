SELECT
    *,
    if(avg_on_hand > 0, units_sold / avg_on_hand, NULL) AS turnover,
    if(turnover > 0, day(last_day(month_start)) / turnover, NULL) AS days_of_stock
FROM (
    SELECT product_id, date_trunc('month', snapshot_date)::DATE AS month_start, avg(quantity_on_hand) AS avg_on_hand
    FROM daily_on_hand
    GROUP BY ALL
) AS stock, LATERAL (
    SELECT ifnull(-sum(quantity), 0)::BIGINT AS units_sold
    FROM stg_inventory_transactions
    WHERE transaction_type = 'sale' AND product_id = stock.product_id
        AND date_trunc('month', transaction_date)::DATE = month_start
)
