SELECT
    *,
    least(row_number() OVER by_date, 4)::INT AS periods_used,
    avg(quantity_on_hand) OVER (by_date ROWS 3 PRECEDING) AS forecast_next,
    lead(quantity_on_hand) OVER by_date - forecast_next AS forecast_error
FROM daily_on_hand
WINDOW by_date AS (PARTITION BY product_id ORDER BY snapshot_date)
