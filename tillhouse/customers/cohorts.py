"""Customer cohort reports."""

from pyspark.sql import DataFrame

from tillhouse.functions import (
    if_positive,
    money,
    money_sum,
    month_number,
    month_start,
    named,
    percentage,
    ratio,
)
from tillhouse.operators.ordering import exact_percentile, running_totals

COHORT_KEY = (
    "customer_segment",
    "value_tier",
    "activity_status",
    "acquisition_channel",
)
REVENUE_PERCENTILES = {
    "revenue_p25": 25,
    "revenue_median": 50,
    "revenue_p75": 75,
    "revenue_p90": 90,
}


def rpt_customer_metrics(dim_customers: DataFrame) -> DataFrame:
    """Compute totals, rates and exact revenue percentiles per cohort. Averages weight all customer rows equally.

    There are only a few, very large cohorts, so each is pre-aggregated to one row per distinct revenue value
    before sorting for the percentiles.
    """
    cumulative_df = running_totals(
        _aggregate_by_cohort_and_revenue(dim_customers),
        {"accounts": "accounts"},
        ["lifetime_revenue"],
        COHORT_KEY,
    )
    percentiles = {
        name: money(exact_percentile("lifetime_revenue", "accounts", percent))
        for name, percent in REVENUE_PERCENTILES.items()
    }
    return cumulative_df.groupBy(*COHORT_KEY).agg(
        *named(
            customer_count="sum(customers)",
            total_orders="sum(orders)",
            completed_orders="sum(completed)",
            cancelled_orders="sum(cancelled)",
            order_completion_rate_pct=_share_of_orders("completed"),
            order_cancellation_rate_pct=_share_of_orders("cancelled"),
            total_revenue=money("sum(revenue)"),
            avg_customer_lifetime_value=ratio("sum(revenue)", "sum(accounts)"),
            avg_order_value=ratio("sum(order_values)", "sum(accounts)"),
            **percentiles,
            avg_tenure_days=f"CAST({ratio('sum(tenure)', 'sum(accounts)', places=0)} AS BIGINT)",
            avg_days_since_last_order=f"CAST({ratio('sum(idle_days)', 'sum(buyers)', places=0)} AS BIGINT)",
            avg_customer_age=ratio("sum(ages)", "sum(known_ages)", places=1),
            total_orders_with_discount="sum(discounted)",
            total_discount_amount=money("sum(discounts)"),
            avg_discount_per_customer=ratio("sum(discounts)", "sum(accounts)"),
            discount_usage_rate_pct=_share_of_orders("discounted"),
            pct_customers_purchased=percentage("sum(buyers)", "sum(accounts)"),
            pct_customers_with_cancellation=percentage(
                "sum(cancellers)", "sum(accounts)"
            ),
            pct_customers_using_discounts=percentage(
                "sum(discount_users)", "sum(accounts)"
            ),
        )
    )


def _aggregate_by_cohort_and_revenue(dim_customers: DataFrame) -> DataFrame:
    """Pre-aggregate by cohort and revenue. Each customer ID has one revenue value, so distinct counts are additive."""
    return dim_customers.groupBy(*COHORT_KEY, "lifetime_revenue").agg(
        *named(
            accounts="count(*)",
            customers="count(DISTINCT customer_id)",
            buyers="count_if(has_purchased)",
            cancellers="count_if(has_cancelled_order)",
            discount_users="count_if(uses_discounts)",
            orders="sum(total_orders)",
            completed="sum(completed_orders)",
            cancelled="sum(cancelled_orders)",
            discounted="sum(orders_with_discount)",
            revenue=money_sum("lifetime_revenue"),
            order_values="sum(avg_order_value)",
            discounts=money_sum("total_discounts_received"),
            tenure="sum(customer_tenure_days)",
            idle_days="sum(days_since_last_order)",
            ages="sum(customer_age)",
            known_ages="count(customer_age)",
        )
    )


def _share_of_orders(count_col: str) -> str:
    return if_positive("sum(orders)", percentage(f"sum({count_col})", "sum(orders)"))


def approx_revenue_percentiles(
    dim_customers: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate revenue percentiles per cohort in one pass, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = ", ".join(
        str(percent / 100) for percent in REVENUE_PERCENTILES.values()
    )
    estimates = f"approx_percentile(lifetime_revenue, array({quantiles}), {accuracy})"
    return (
        dim_customers.groupBy(*COHORT_KEY)
        .agg(*named(row_count="count(*)", estimates=estimates))
        .selectExpr(
            *COHORT_KEY,
            "row_count",
            *(
                f"estimates[{i}] AS {name}"
                for i, name in enumerate(REVENUE_PERCENTILES)
            ),
        )
    )


def channel_cohort_retention(
    current_customers: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Compute monthly retention by acquisition channel and first-order month, excluding cancelled orders.

    Both windows have one row per month in each partition, so partition size is bounded by the number of months.
    """
    active_months_df = (
        stg_orders.filter("order_status <> 'cancelled'")
        .groupBy("customer_id", *named(order_month=month_start("order_date")))
        .agg(*named(revenue=money_sum("total_amount")))
        .selectExpr(
            "*", "min(order_month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
        .join(
            current_customers.select("customer_id", "acquisition_channel"),
            "customer_id",
        )
    )
    months_since = f"{month_number('order_month')} - {month_number('cohort_month')}"
    # Every customer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = (
        "max(active_customers) OVER (PARTITION BY acquisition_channel, cohort_month)"
    )
    return (
        active_months_df.groupBy(
            "acquisition_channel", "cohort_month", *named(months_since=months_since)
        )
        .agg(*named(active_customers="count(*)", revenue=money("sum(revenue)")))
        .selectExpr(
            "acquisition_channel",
            "cohort_month",
            "months_since",
            f"{cohort_size} AS cohort_size",
            "active_customers",
            f"{percentage('active_customers', cohort_size)} AS retention_pct",
            "revenue",
        )
    )
