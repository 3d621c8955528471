WITH strange_labels(table_name, column_name, failures) AS (
    SELECT 'dim_categories', 'department', count(DISTINCT department) FROM dim_categories
    WHERE department NOT IN ('workshop', 'pantry', 'trail & camp', 'wardrobe', 'playroom', 'studio', 'yard', 'gadgetry')
    UNION ALL SELECT 'stg_suppliers', 'lead_time_category', count(DISTINCT lead_time_category) FROM stg_suppliers
    WHERE lead_time_category NOT IN ('fast', 'medium', 'slow')
    UNION ALL SELECT 'stg_inventory_snapshots', 'inventory_health', count(DISTINCT inventory_health)
    FROM stg_inventory_snapshots WHERE inventory_health NOT IN ('critical', 'low', 'healthy', 'overstocked')
    UNION ALL SELECT 'dim_suppliers', 'supplier_tier', count(DISTINCT supplier_tier) FROM dim_suppliers
    WHERE supplier_tier NOT IN ('platinum', 'gold', 'silver')
    UNION ALL SELECT 'fct_reviews', 'rating_category', count(DISTINCT rating_category) FROM fct_reviews
    WHERE rating_category NOT IN ('Poor', 'Average', 'Good')
), outcomes AS (
    SELECT table_name, column_name, 'accepted_values' AS check_name, failures, false AS warns FROM strange_labels
    UNION ALL
    SELECT table_name, column_name, 'accepted_range', count(side), false
    FROM (
        VALUES ('raw_reviews', 'rating'), ('raw_suppliers', 'reliability_score'),
            ('stg_order_items', 'discount_percentage'), ('stg_product_suppliers', 'margin_percentage')
    ) AS targets(table_name, column_name) LEFT JOIN check_accepted_range USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'freshness', (status = 'error')::INT, status = 'warn' FROM check_source_freshness
    UNION ALL
    SELECT 'raw_reviews', NULL, 'unique_combination', count(*), false FROM check_unique_combination
    UNION ALL
    SELECT 'dim_inventory_history', NULL, rule_name, ifnull(sum(violation_count), 0), false
    FROM (VALUES ('inverted_interval'), ('repeated_key'), ('no_current_row')) AS rules(rule_name)
    LEFT JOIN check_scd2_integrity USING (rule_name)
    GROUP BY ALL
)
SELECT
    table_name, column_name, check_name, failures::BIGINT AS failures,
    if(failures > 0, 'fail', if(warns, 'warn', 'pass')) AS status
FROM outcomes
