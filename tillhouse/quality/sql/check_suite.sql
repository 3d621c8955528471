SELECT * FROM check_raw_layer
UNION ALL SELECT * FROM check_silver_layer
UNION ALL SELECT * FROM check_gold_layer
