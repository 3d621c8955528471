SELECT
    product_id, spell_start, duration_days,
    ifnull(sum(quantity) FILTER (spell_start - order_date BETWEEN 1 AND 28), 0)::BIGINT AS units_before,
    ifnull(sum(quantity) FILTER (order_date - spell_start BETWEEN 0 AND duration_days - 1), 0)::BIGINT AS units_during,
    greatest(units_before * duration_days / 28 - units_during, 0) AS lost_units,
    ifnull(
        lost_units * sum(line_total_after_discount) FILTER (spell_start - order_date BETWEEN 1 AND 28) / units_before, 0
    ) AS lost_revenue
FROM stockout_spells LEFT JOIN fct_order_items USING (product_id)
GROUP BY 1, 2, 3
