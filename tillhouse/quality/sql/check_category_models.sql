SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('stg_categories', 'category_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM stg_categories GROUP BY category_id HAVING count(category_id) > 1))),
    ('stg_categories', 'category_id', 'not_null',
        (SELECT count(*) FROM stg_categories WHERE category_id ISNULL)),
    ('dim_categories', 'category_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM dim_categories GROUP BY category_id HAVING count(category_id) > 1))),
    ('dim_categories', 'category_id', 'not_null',
        (SELECT count(*) FROM dim_categories WHERE category_id ISNULL)),
    ('stg_categories', 'category_name', 'not_null',
        (SELECT count(*) FROM stg_categories WHERE category_name ISNULL))
) AS outcomes(table_name, column_name, check_name, failures)
