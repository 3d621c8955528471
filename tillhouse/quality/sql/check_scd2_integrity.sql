SELECT product_id, 'inverted_interval' AS rule_name, count(*) AS violation_count
FROM dim_inventory_history
WHERE valid_to < valid_from
GROUP BY product_id
UNION ALL
SELECT product_id, 'repeated_key', count(DISTINCT inventory_sk)
FROM dim_inventory_history
WHERE inventory_sk IN (SELECT inventory_sk FROM dim_inventory_history GROUP BY inventory_sk HAVING count(*) > 1)
GROUP BY product_id
UNION ALL
SELECT product_id, 'no_current_row', 1 FROM dim_inventory_history GROUP BY product_id HAVING NOT bool_or(is_current)
