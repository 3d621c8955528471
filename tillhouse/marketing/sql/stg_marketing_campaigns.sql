WITH filled AS (
    SELECT
        campaign_id, trim(campaign_name, ' ') AS campaign_name, lower(trim(campaign_type, ' ')) AS campaign_type,
        start_date, end_date, created_at,
        ifnull(COLUMNS(['budget', 'spend', 'impressions', 'clicks', 'conversions']), 0),
        (raw.spend > raw.budget) IS TRUE AS is_over_budget
    FROM raw_marketing_campaigns AS raw
)
SELECT
    campaign_id, campaign_name, campaign_type, start_date, end_date,
    (end_date - start_date)::INT AS campaign_duration_days,
    budget, spend,
    if(budget > 0, 100 * spend / budget, 0)::DECIMAL(28, 9)::DECIMAL(18, 2) AS budget_utilization_pct,
    impressions, clicks, conversions,
    if(impressions > 0, 100 * clicks / impressions, 0)::DECIMAL(28, 12)::DECIMAL(18, 4) AS ctr_percentage,
    if(clicks > 0, 100 * conversions / clicks, 0)::DECIMAL(28, 12)::DECIMAL(18, 4) AS conversion_rate_percentage,
    if(clicks > 0, spend / clicks, 0)::DECIMAL(28, 9)::DECIMAL(18, 2) AS cost_per_click,
    if(conversions > 0, spend / conversions, 0)::DECIMAL(28, 9)::DECIMAL(18, 2) AS cost_per_acquisition,
    if(start_date > DATE '2025-07-01', 'upcoming', if(end_date < DATE '2025-07-01', 'completed', 'active'))
        AS campaign_status,
    is_over_budget,
    conversions > 0 AS has_conversions,
    created_at
FROM filled
WHERE campaign_id NOTNULL AND campaign_name NOTNULL AND start_date <= end_date
    AND campaign_type IN ('email', 'social', 'search', 'display', 'affiliate', 'influencer', 'other')
