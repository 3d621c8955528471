WITH months AS (
    SELECT product_id, month::INT AS month_of_year, sum(if(order_month = month, quantity, 0))::BIGINT AS units_sold
    FROM fct_order_items, generate_series(1, 12) AS calendar(month)
    GROUP BY ALL
)
SELECT
    *,
    units_sold / avg(units_sold) OVER product AS seasonal_index,
    first_value(month_of_year) OVER (product ORDER BY units_sold DESC, month_of_year) AS peak_month,
    6 * max(units_sold) OVER product >= sum(units_sold) OVER product AND sum(units_sold) OVER product >= 120
        AS is_seasonal
FROM months
WINDOW product AS (PARTITION BY product_id)
