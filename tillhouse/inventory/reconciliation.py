"""Reconciliation of the stock ledger with stock counts and orders."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import classify, literal, money, named, one_of
from tillhouse.operators.joins import as_of_join, skew_join

# Statuses of orders that have shipped, and the date the ledger started recording shipments.
SHIPPED_STATUSES = ("shipped", "delivered", "returned")
LEDGER_START_DATE = date(2024, 7, 1)

COUNT_STATUS = classify(
    {
        "match": "difference = 0",
        "surplus": "difference > 0",
        "shortage": "difference < 0",
    },
    otherwise="uncounted",
)
BOOKING_STATUS = classify(
    {"not_booked": "booked_units = 0", "not_ordered": "ordered_units = 0"},
    otherwise="quantity_differs",
)


def ledger_snapshot_reconciliation(
    stock_counts: DataFrame, stock_movements: DataFrame
) -> DataFrame:
    """Reconcile each stock count with that day's closing ledger balance."""
    closing_balances = (
        stock_movements.groupBy("product_id", "transaction_date")
        .agg(*named(change="sum(quantity)"))
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY product_id ORDER BY transaction_date) AS balance",
        )
    )
    return (
        as_of_join(
            stock_counts,
            closing_balances,
            "product_id",
            "snapshot_date",
            "transaction_date",
        )
        .selectExpr(
            "snapshot_id",
            "product_id",
            "snapshot_date",
            "quantity_on_hand",
            "coalesce(balance, 0) AS ledger_balance",
            "quantity_on_hand - coalesce(balance, 0) AS difference",
        )
        .selectExpr("*", f"{COUNT_STATUS} AS match_status")
    )


def order_ledger_reconciliation(
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    stg_inventory_transactions: DataFrame,
    opened_on: date = LEDGER_START_DATE,
) -> DataFrame:
    """Return the order-product pairs whose shipped units differ from the sales recorded in the ledger."""
    shipped = stg_orders.filter(
        f"{one_of('order_status', SHIPPED_STATUSES)} AND order_date >= {literal(opened_on)}"
    )
    order_lines = skew_join(
        stg_order_items, shipped.select("order_id").distinct(), "order_id", "left_semi"
    ).selectExpr("order_id", "product_id", "quantity AS ordered", "0L AS booked")
    booked_sales = stg_inventory_transactions.filter(
        "transaction_type = 'sale' AND order_number IS NOT NULL"
    ).selectExpr(
        "order_number AS order_id",
        "product_id",
        "0L AS ordered",
        "abs(quantity) AS booked",
    )
    return (
        order_lines.unionByName(booked_sales)
        .groupBy("order_id", "product_id")
        .agg(*named(ordered_units="sum(ordered)", booked_units="sum(booked)"))
        .filter("ordered_units <> booked_units")
        .selectExpr("*", f"{BOOKING_STATUS} AS match_status")
    )


def profit_at_historical_cost(
    fct_order_items: DataFrame, stock_movements: DataFrame
) -> DataFrame:
    """Compare each order line's profit at the restock cost as of its order date with its profit at current cost."""
    restock_costs = (
        stock_movements.filter("transaction_type = 'restock' AND unit_cost IS NOT NULL")
        .groupBy("product_id", "transaction_date")
        .agg(*named(historical_unit_cost="max_by(unit_cost, transaction_id)"))
    )
    profit = money("line_total_after_discount - quantity * historical_unit_cost")
    return as_of_join(
        fct_order_items, restock_costs, "product_id", "order_date", "transaction_date"
    ).selectExpr(
        "order_item_id",
        "product_id",
        "order_date",
        "estimated_profit",
        "historical_unit_cost",
        f"{profit} AS historical_profit",
        f"{money(f'{profit} - estimated_profit')} AS profit_difference",
    )
