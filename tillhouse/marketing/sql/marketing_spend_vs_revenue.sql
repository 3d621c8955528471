WITH days AS (
    SELECT
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day,
        campaign_id,
        spend / (end_date - start_date + 1) AS daily_spend
    FROM stg_marketing_campaigns
    UNION ALL BY NAME
    SELECT order_date AS day, total_amount FROM stg_orders WHERE is_completed
)
SELECT
    date_trunc('month', day)::DATE AS month_start,
    count(DISTINCT campaign_id) AS campaigns_running,
    ifnull(sum(daily_spend), 0) AS allocated_spend,
    ifnull(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
    if(allocated_spend > 0, revenue / allocated_spend, NULL) AS blended_return
FROM days
GROUP BY 1
