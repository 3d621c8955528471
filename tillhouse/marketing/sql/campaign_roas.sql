WITH campaign_days AS (
    SELECT
        campaign_id, campaign_type,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS order_date,
        spend / (end_date - start_date + 1) AS daily_spend
    FROM newest_campaigns
    WHERE spend > 0
), shares AS (
    SELECT *, daily_spend / sum(daily_spend) OVER (PARTITION BY campaign_type, order_date) AS share
    FROM campaign_days
), audience AS (
    SELECT customer_id, ifnull(kind, trim(acquisition_channel, ' ')) AS campaign_type
    FROM current_customers
    LEFT JOIN (
        VALUES ('search_ads', 'search'), ('paid_search', 'search'), ('social_ads', 'social'), ('newsletter', 'email'),
            ('friend_invite', 'affiliate'), ('referral', 'affiliate'), ('podcast', 'influencer'),
            ('marketplace', 'display')
    ) AS responds_to(channel, kind) ON channel = trim(acquisition_channel, ' ')
), sales AS (
    SELECT campaign_type, order_date, count(*) AS placed, sum(total_amount) AS revenue
    FROM completed_orders JOIN audience USING (customer_id)
    GROUP BY ALL
), attributed AS (
    SELECT campaign_id, sum(share * placed) AS placed, sum(share * revenue) AS revenue
    FROM shares JOIN sales USING (campaign_type, order_date)
    GROUP BY ALL
)
SELECT
    campaign_id, campaign_name, campaign_type, start_date, end_date, campaign_status, spend,
    if(has_audience, ifnull(placed, 0), NULL) AS attributed_orders,
    if(has_audience, ifnull(revenue, 0), NULL) AS attributed_revenue,
    if(spend > 0, attributed_revenue / spend, NULL) AS roas
FROM newest_campaigns
LEFT JOIN attributed USING (campaign_id)
LEFT JOIN (SELECT DISTINCT campaign_type, true AS has_audience FROM audience) USING (campaign_type)
