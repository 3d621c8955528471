"""Attribute orders to campaigns using the log of customer touchpoints."""

from pyspark.sql import DataFrame

from tillhouse.functions import money_or_zero, money_sum, named
from tillhouse.marketing.returns import get_completed_orders
from tillhouse.operators.joins import skew_join
from tillhouse.operators.versions import deduplicate
from tillhouse.sources.scratch import materialize


def campaign_last_touch(
    stg_marketing_campaigns: DataFrame,
    raw_campaign_touches: DataFrame,
    stg_orders: DataFrame,
    within_days: int = 7,
) -> DataFrame:
    """Return each campaign's touches, customer reach, attributed orders and revenue, and return on ad spend (ROAS).

    A completed order is fully attributed to the campaign that last touched its customer, within a lookback window of
    ``within_days`` before the order was created. Timestamp ties go to the higher campaign id. Touches for unknown
    campaigns are ignored. ROAS is null for a campaign that never reached a known customer, as it can't be measured.
    """
    campaigns = deduplicate(stg_marketing_campaigns, ["campaign_id"], ["created_at"])
    touches = materialize(
        skew_join(
            raw_campaign_touches.distinct(), campaigns, "campaign_id", "left_semi"
        )
    )
    reach = touches.groupBy("campaign_id").agg(
        *named(touches="count(*)", reached="count(DISTINCT customer_id)")
    )
    attributed = (
        _with_last_touch(get_completed_orders(stg_orders), touches)
        .filter(f"moment <= touch.touched_at + INTERVAL {within_days} DAYS")
        .groupBy("touch.campaign_id")
        .agg(*named(orders="count(*)", revenue=money_sum("total_amount")))
    )
    report = campaigns.join(reach, "campaign_id", "left").join(
        attributed, "campaign_id", "left"
    )
    return report.selectExpr(
        "campaign_id",
        "campaign_name",
        "campaign_type",
        "spend",
        "coalesce(touches, 0) AS touches",
        "coalesce(reached, 0) AS customers_reached",
        "coalesce(orders, 0) AS attributed_orders",
        f"{money_or_zero('revenue')} AS attributed_revenue",
        "IF(spend > 0 AND reached > 0, double(coalesce(revenue, 0)) / spend, NULL) AS roas",
    )


def _with_last_touch(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Return each order's timestamp (``moment``) and amount, with its customer's latest ``touch`` as of that time.

    Orders and touches are unioned into one timeline to avoid a many-to-many join. The timeline is partitioned by
    customer and hour to reduce skew from the guest customer. The latest touch from earlier hours is carried forward.
    """
    order_events = orders.selectExpr(
        "customer_id", "created_at AS moment", "total_amount"
    )
    touch_events = touches.selectExpr(
        "customer_id",
        "touched_at AS moment",
        "struct(touched_at, campaign_id) AS touch",
    )
    events = order_events.unionByName(touch_events.dropna(), allowMissingColumns=True)
    events = materialize(
        events.selectExpr(
            "*", "24L * unix_date(date(moment)) + hour(moment) AS hour_no"
        )
    )

    prior_hours_window = "PARTITION BY customer_id ORDER BY hour_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_touches = (
        events.groupBy("customer_id", "hour_no")
        .agg(*named(latest="max(touch)"))
        .selectExpr(
            "customer_id",
            "hour_no",
            f"max(latest) OVER ({prior_hours_window}) AS inherited",
        )
    )
    return (
        events.selectExpr(
            "*",
            "max(touch) OVER (PARTITION BY customer_id, hour_no ORDER BY moment) AS own",
        )
        .filter("touch IS NULL")
        .join(prior_touches, ["customer_id", "hour_no"])
        .selectExpr("moment", "total_amount", "coalesce(own, inherited) AS touch")
    )
