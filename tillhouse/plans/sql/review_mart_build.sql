SELECT
    table_name, layer, row_count,
    count(check_name) AS checks_run,
    count(*) FILTER (status = 'fail') AS checks_failed,
    ifnull(sum(failures), 0)::BIGINT AS failures
FROM (VALUES
    ('stg_reviews', 'silver', (SELECT count(*) FROM stg_reviews)),
    ('fct_reviews', 'gold', (SELECT count(*) FROM fct_reviews)),
    ('rpt_product_ratings', 'gold', (SELECT count(*) FROM rpt_product_ratings)),
    ('rpt_customer_review_activity', 'gold', (SELECT count(*) FROM rpt_customer_review_activity))
) AS built(table_name, layer, row_count)
LEFT JOIN check_review_models USING (table_name)
GROUP BY ALL
