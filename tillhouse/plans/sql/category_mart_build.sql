SELECT
    table_name, layer, row_count,
    count(check_name) AS checks_run,
    count(*) FILTER (status = 'fail') AS checks_failed,
    ifnull(sum(failures), 0)::BIGINT AS failures
FROM (VALUES
    ('stg_categories', 'silver', (SELECT count(*) FROM stg_categories)),
    ('dim_categories', 'gold', (SELECT count(*) FROM dim_categories)),
    ('rpt_sales_by_category', 'gold', (SELECT count(*) FROM rpt_sales_by_category))
) AS built(table_name, layer, row_count)
LEFT JOIN check_category_models USING (table_name)
GROUP BY ALL
