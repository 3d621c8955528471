"""Order-level reports."""

from pyspark.sql import DataFrame

from tillhouse.functions import (
    classify,
    money,
    money_mean,
    money_sum,
    named,
    percentage,
)
from tillhouse.operators.versions import deduplicate

MATCH_STATUS = classify(
    {
        "no_header": "headers IS NULL",
        "repeated_header": "headers > 1",
        "no_lines": "lines IS NULL",
        "mismatch": "header_subtotal <> lines_subtotal",
    },
    otherwise="match",
)


def rpt_monthly_sales(stg_orders: DataFrame) -> DataFrame:
    """Compute monthly order count, revenue and average order value across all order statuses."""
    return stg_orders.groupBy("order_year_month").agg(
        *named(
            order_count="count(DISTINCT order_id)",
            total_revenue=money_sum("total_amount"),
            avg_order_value=money_mean("total_amount"),
        )
    )


def duplicate_order_impact(stg_orders: DataFrame) -> DataFrame:
    """Measure how much duplicate orders overstate each month's reported revenue.

    Deduplication keeps the latest row per order by ``created_at``, breaking ties by latest month, then highest total.
    """
    orders = stg_orders.select(
        "order_id", "created_at", "order_year_month", "total_amount"
    )
    reported_totals = orders.groupBy("order_year_month").agg(
        *named(order_rows="count(*)", reported=money_sum("total_amount"))
    )
    deduplicated_totals = (
        deduplicate(orders, ["order_id"], ["created_at"])
        .groupBy("order_year_month")
        .agg(*named(orders="count(*)", standing=money_sum("total_amount")))
    )
    overstated_revenue = money("reported - coalesce(standing, 0)")
    return reported_totals.join(
        deduplicated_totals, "order_year_month", "left"
    ).selectExpr(
        "order_year_month",
        "order_rows",
        "order_rows - coalesce(orders, 0) AS surplus_rows",
        "reported AS reported_revenue",
        f"{overstated_revenue} AS overstated_revenue",
        f"{percentage(overstated_revenue, 'reported')} AS overstated_pct",
    )


def order_reconciliation(
    stg_orders: DataFrame, stg_order_items: DataFrame
) -> DataFrame:
    """Report whether each order ID in either input has exactly one header, matching its pre-discount line totals."""
    header_totals = stg_orders.groupBy("order_id").agg(
        *named(headers="count(*)", header_subtotal="max(subtotal_amount)")
    )
    line_totals = stg_order_items.groupBy("order_id").agg(
        *named(lines="count(*)", lines_subtotal=money_sum("line_total"))
    )
    return header_totals.join(line_totals, "order_id", "full").selectExpr(
        "order_id",
        "coalesce(headers, 0) AS header_count",
        "coalesce(lines, 0) AS line_count",
        "header_subtotal",
        "lines_subtotal",
        f"{money('header_subtotal - lines_subtotal')} AS difference",
        f"{MATCH_STATUS} AS match_status",
    )
