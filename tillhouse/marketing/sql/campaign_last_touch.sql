WITH known_touches AS (
    SELECT DISTINCT * FROM raw_campaign_touches WHERE campaign_id IN (SELECT campaign_id FROM newest_campaigns)
), reach AS (
    SELECT campaign_id, count(*) AS met, count(DISTINCT customer_id) AS reached FROM known_touches GROUP BY ALL
), last_touches AS (
    SELECT campaign_id, total_amount
    FROM completed_orders JOIN known_touches USING (customer_id)
    WHERE created_at BETWEEN touched_at AND touched_at + INTERVAL 7 DAYS
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY touched_at DESC, campaign_id DESC)
), credited AS (
    SELECT campaign_id, count(*) AS placed, sum(total_amount) AS revenue FROM last_touches GROUP BY ALL
)
SELECT
    campaign_id, campaign_name, campaign_type, spend,
    ifnull(met, 0) AS touches,
    ifnull(reached, 0) AS customers_reached,
    ifnull(placed, 0) AS attributed_orders,
    ifnull(revenue, 0)::DECIMAL(18, 2) AS attributed_revenue,
    if(spend > 0 AND reached > 0, attributed_revenue / spend, NULL) AS roas
FROM newest_campaigns LEFT JOIN reach USING (campaign_id) LEFT JOIN credited USING (campaign_id)
