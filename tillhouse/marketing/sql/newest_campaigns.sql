SELECT * FROM stg_marketing_campaigns
QUALIFY 1 = row_number() OVER (
    PARTITION BY campaign_id
    ORDER BY created_at DESC, campaign_name DESC, campaign_type DESC, start_date DESC, end_date DESC,
        budget DESC, spend DESC
)
