"""Silver staging model for marketing campaigns."""

from datetime import date

from tillhouse.functions import (
    classify,
    flag,
    if_positive,
    literal,
    money_or_zero,
    money_share,
    normalized,
    one_of,
    percentage,
    ratio,
)
from tillhouse.operators.relations import Relation, SqlModel, select_sql

# Accepted values for campaign_type.
CAMPAIGN_TYPES = (
    "email",
    "social",
    "search",
    "display",
    "affiliate",
    "influencer",
    "other",
)

# Validation rules for raw campaigns, keyed by column in schema order. Rows that fail any rule are dropped.
CAMPAIGN_RULES = {
    "campaign_id": "campaign_id IS NOT NULL",
    "campaign_name": "campaign_name IS NOT NULL",
    "campaign_type": one_of(normalized("campaign_type"), CAMPAIGN_TYPES),
    "start_date": "start_date IS NOT NULL",
    "end_date": "end_date >= start_date",
}


@SqlModel
def stg_marketing_campaigns(raw_marketing_campaigns: Relation, as_of: date) -> str:
    """Select valid campaigns with budget utilization, rates, unit costs and status. Undefined ratios default to 0."""
    spend = money_or_zero("spend")
    clicks = "coalesce(clicks, 0)"
    conversions = "coalesce(conversions, 0)"
    status = classify(
        {
            "upcoming": f"start_date > {literal(as_of)}",
            "completed": f"end_date < {literal(as_of)}",
        },
        otherwise="active",
    )
    columns = [
        "campaign_id",
        "trim(campaign_name) AS campaign_name",
        f"{normalized('campaign_type')} AS campaign_type",
        "start_date",
        "end_date",
        "datediff(end_date, start_date) AS campaign_duration_days",
        f"{money_or_zero('budget')} AS budget",
        f"{spend} AS spend",
        f"{money_share(spend, 'budget')} AS budget_utilization_pct",
        "coalesce(impressions, 0) AS impressions",
        f"{clicks} AS clicks",
        f"{conversions} AS conversions",
        f"{if_positive('impressions', percentage(clicks, 'impressions', places=4))} AS ctr_percentage",
        f"{if_positive('clicks', percentage(conversions, 'clicks', places=4))} AS conversion_rate_percentage",
        f"{if_positive('clicks', ratio(spend, 'clicks'))} AS cost_per_click",
        f"{if_positive('conversions', ratio(spend, 'conversions'))} AS cost_per_acquisition",
        f"{status} AS campaign_status",
        f"{flag('spend > budget')} AS is_over_budget",
        f"{flag('conversions > 0')} AS has_conversions",
        "created_at",
    ]
    return select_sql(raw_marketing_campaigns, columns, CAMPAIGN_RULES.values())
