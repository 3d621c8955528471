"""Return on ad spend reports. Both allocate a campaign's spend evenly from its start date to its end date inclusive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions import literal, money_or_zero, money_sum, month_start, named
from tillhouse.marketing.staging import CAMPAIGN_TYPES
from tillhouse.operators.joins import skew_join
from tillhouse.operators.versions import deduplicate

# Use decimals so that sums don't depend on row order and a campaign's start and end deltas cancel exactly.
DAILY_SPEND = "(CAST(spend AS DECIMAL(34, 18)) / (campaign_duration_days + 1))"

# Maps each acquisition channel to a campaign type for attribution. The direct channel has no mapping.
CHANNEL_CAMPAIGN_TYPES = {
    **{campaign_type: campaign_type for campaign_type in CAMPAIGN_TYPES},
    "search_ads": "search",
    "paid_search": "search",
    "social_ads": "social",
    "newsletter": "email",
    "friend_invite": "affiliate",
    "referral": "affiliate",
    "podcast": "influencer",
    "marketplace": "display",
}


def marketing_spend_vs_revenue(
    stg_marketing_campaigns: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Compute monthly campaign spend, completed order revenue and the blended return on spend."""
    active_days = "datediff(least(end_date, last_day(month_start)), greatest(start_date, month_start)) + 1"
    prorated_spend = f"CAST(spend * ({active_days}) AS DECIMAL(38, 18)) / (campaign_duration_days + 1)"
    months = f"sequence({month_start('start_date')}, end_date, INTERVAL 1 MONTH)"
    spend_df = (
        stg_marketing_campaigns.selectExpr("*", f"explode({months}) AS month_start")
        .groupBy("month_start")
        .agg(
            *named(
                campaigns="count(DISTINCT campaign_id)",
                spend=f"CAST(sum({prorated_spend}) AS DOUBLE)",
            )
        )
    )
    revenue_df = (
        stg_orders.filter("is_completed")
        .groupBy(*named(month_start=month_start("order_date")))
        .agg(*named(revenue=money_sum("total_amount")))
    )
    return spend_df.join(revenue_df, "month_start", "full").selectExpr(
        "month_start",
        "coalesce(campaigns, 0) AS campaigns_running",
        "coalesce(spend, 0) AS allocated_spend",
        f"{money_or_zero('revenue')} AS revenue",
        "IF(spend > 0, coalesce(revenue, 0) / spend, NULL) AS blended_return",
    )


def campaign_roas(
    stg_marketing_campaigns: DataFrame,
    stg_orders: DataFrame,
    current_customers: DataFrame,
    channel_types: Mapping[str, str] = CHANNEL_CAMPAIGN_TYPES,
) -> DataFrame:
    """Compute attributed orders, attributed revenue and return on ad spend (ROAS) per campaign.

    No tracking data is required: each completed order is split among the campaigns that are active on its date and
    match its customer's acquisition channel, weighted by daily spend. Orders with no matching campaign stay
    unattributed. If no customer's channel maps to a campaign's type, its metrics are unknown and returned as null.
    Campaigns and orders are deduplicated to their latest version.

    To avoid joining orders to campaigns, a calendar per campaign type holds the cumulative return per dollar of
    daily spend. Each campaign takes the difference between the values at its start and end.
    """
    campaigns_df = deduplicate(
        stg_marketing_campaigns, ["campaign_id"], ["created_at"]
    ).selectExpr(
        "*",
        f"greatest({DAILY_SPEND}, 0) AS daily_spend",
        "date_add(end_date, 1) AS day_after",
    )
    audience_df = _build_audience(current_customers, channel_types)
    calendar_df = _cumulative_returns_per_dollar(
        campaigns_df, _aggregate_daily_sales(stg_orders, audience_df)
    )
    calendar_df = calendar_df.join(
        audience_df.select("campaign_type").distinct(), "campaign_type", "left_semi"
    )
    for date_col, output_col in {
        "start_date": "at_start",
        "day_after": "at_end",
    }.items():
        lookup_df = calendar_df.selectExpr(
            "campaign_type", f"day AS {date_col}", f"earned_before AS {output_col}"
        )
        campaigns_df = skew_join(
            campaigns_df, lookup_df, ["campaign_type", date_col], "left"
        )
    attributed_revenue = "daily_spend * (at_end.revenue - at_start.revenue)"
    return campaigns_df.selectExpr(
        "campaign_id",
        "campaign_name",
        "campaign_type",
        "start_date",
        "end_date",
        "campaign_status",
        "spend",
        "daily_spend * (at_end.orders - at_start.orders) AS attributed_orders",
        f"{attributed_revenue} AS attributed_revenue",
        f"IF(spend > 0, {attributed_revenue} / spend, NULL) AS roas",
    )


def get_completed_orders(stg_orders: DataFrame) -> DataFrame:
    """Return the latest version of each order if it is completed. Ties on ``created_at`` prefer a completed version."""
    orders_df = stg_orders.select(
        "order_id",
        "created_at",
        "is_completed",
        "total_amount",
        "order_date",
        "customer_id",
    )
    return deduplicate(orders_df, ["order_id"], ["created_at"]).filter("is_completed")


def _build_audience(
    current_customers: DataFrame, channel_types: Mapping[str, str]
) -> DataFrame:
    """Map each customer to a campaign type by acquisition channel, dropping customers with no mapping."""
    map_args = ", ".join(
        f"{literal(channel)}, {literal(type_name)}"
        for channel, type_name in channel_types.items()
    )
    lookup = f"try_element_at(CAST(map({map_args}) AS MAP<STRING, STRING>), trim(acquisition_channel))"
    return current_customers.selectExpr(
        "customer_id", f"{lookup} AS campaign_type"
    ).filter("campaign_type IS NOT NULL")


def _aggregate_daily_sales(stg_orders: DataFrame, audience_df: DataFrame) -> DataFrame:
    """Aggregate completed orders and revenue by day and the customer's campaign type."""
    return (
        skew_join(get_completed_orders(stg_orders), audience_df, "customer_id")
        .groupBy("campaign_type", *named(day="order_date"))
        .agg(*named(orders="count(*)", revenue=money_sum("total_amount")))
    )


def _cumulative_returns_per_dollar(
    campaigns_df: DataFrame, daily_sales_df: DataFrame
) -> DataFrame:
    """For each campaign type and day, sum orders and revenue per dollar of daily spend over all preceding days."""
    spend_deltas_df = campaigns_df.selectExpr(
        "campaign_type",
        "stack(2, start_date, daily_spend, day_after, -daily_spend) AS (day, change)",
    )
    daily_window = "PARTITION BY campaign_type ORDER BY day"
    preceding_window = (
        f"{daily_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    cumulative_fields = ", ".join(
        f"coalesce(sum(try_divide({measure}, total_spend)) OVER ({preceding_window}), 0) AS {measure}"
        for measure in ("orders", "revenue")
    )
    return (
        spend_deltas_df.unionByName(daily_sales_df, allowMissingColumns=True)
        .groupBy("campaign_type", "day")
        .agg(*named(change="sum(change)", orders="sum(orders)", revenue="sum(revenue)"))
        .selectExpr(
            "*", f"CAST(sum(change) OVER ({daily_window}) AS DOUBLE) AS total_spend"
        )
        .selectExpr(
            "campaign_type", "day", f"struct({cumulative_fields}) AS earned_before"
        )
    )
