"""Inventory valuation and estimates of sales lost to stockouts."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import days_until, money_or_zero, named
from tillhouse.inventory.ledger import LEDGER_ORDER
from tillhouse.inventory.planning import stockout_spells
from tillhouse.operators.joins import as_of_join, skew_join
from tillhouse.operators.timeline import along_timeline, running_sum


def fifo_stock_valuation(
    stock_movements: DataFrame, raw_inventory_transactions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the value and age of each product's ledger balance using first-in, first-out (FIFO) costing.

    The balance is allocated to receipts from newest to oldest. Units from receipts with no cost are counted but
    excluded from the value. The raw ledger is used only to detect skewed product keys.
    """
    balances = (
        stock_movements.groupBy("product_id")
        .agg(*named(balance="sum(quantity)"))
        .filter("balance > 0")
    )
    receipts = along_timeline(
        stock_movements.filter("quantity > 0"),
        **LEDGER_ORDER,
        measures={"received_since": running_sum("quantity", newest_first=True)},
        sized_by=raw_inventory_transactions,
    )
    return (
        skew_join(receipts, balances, "product_id")
        .selectExpr(
            "*", "least(quantity, balance - (received_since - quantity)) AS remaining"
        )
        .filter("remaining > 0")
        .groupBy("product_id")
        .agg(
            *named(
                units_in_stock="sum(remaining)",
                uncosted_units="sum(IF(unit_cost IS NULL, remaining, 0))",
                stock_value=money_or_zero("sum(remaining * unit_cost)"),
                oldest_receipt_date="min(transaction_date)",
                avg_age_days=f"sum(remaining * {days_until('transaction_date', as_of)}) / sum(remaining)",
            )
        )
    )


def stockout_lost_sales(
    stock_counts: DataFrame,
    fct_order_items: DataFrame,
    as_of: date,
    lookback_days: int = 28,
) -> DataFrame:
    """Estimate lost sales per stockout period, using the sales rate in the prior ``lookback_days`` as a baseline.

    Lost units are valued at the average price paid in the baseline period. Sales in a period are the difference
    between the product's running totals at its boundaries, which avoids a range join of stockouts to order lines.
    """
    over_clause = "OVER (PARTITION BY product_id ORDER BY order_date)"
    cumulative_sales = fct_order_items.groupBy("product_id", "order_date").agg(
        *named(
            units=f"sum(sum(quantity)) {over_clause}",
            revenue=f"sum(sum(line_total_after_discount)) {over_clause}",
        )
    )
    period_boundaries = stockout_spells(stock_counts, as_of).selectExpr(
        "*",
        f"""stack(3,
            'long_before', date_sub(spell_start, {lookback_days} + 1),
            'before', date_sub(spell_start, 1),
            'after', date_add(spell_start, greatest(duration_days, 0) - 1)
        ) AS (moment, day)""",
    )

    def sum_between(measure: str, start: str, end: str) -> str:
        return f"coalesce(sum(CASE moment WHEN '{end}' THEN {measure} WHEN '{start}' THEN -{measure} END), 0)"

    lost_units = (
        f"greatest(units_before * duration_days / {lookback_days} - units_during, 0)"
    )
    return (
        as_of_join(
            period_boundaries, cumulative_sales, "product_id", "day", "order_date"
        )
        .groupBy("product_id", "spell_start", "duration_days")
        .agg(
            *named(
                units_before=sum_between("units", "long_before", "before"),
                units_during=sum_between("units", "before", "after"),
                revenue_before=sum_between("revenue", "long_before", "before"),
            )
        )
        .selectExpr(
            "* EXCEPT (revenue_before)",
            f"{lost_units} AS lost_units",
            f"coalesce(try_divide({lost_units} * revenue_before, units_before), 0) AS lost_revenue",
        )
    )
