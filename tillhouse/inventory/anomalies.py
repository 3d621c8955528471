"""Anomaly detection for stock movements and stock counts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillhouse.functions import literal, named, one_of
from tillhouse.inventory.stock import SNAPSHOT_ORDER
from tillhouse.operators.joins import skew_join
from tillhouse.operators.outliers import find_outliers
from tillhouse.operators.relations import union_all
from tillhouse.operators.timeline import along_timeline, previous_value

# Non-business days, when no stock should move. Weekdays start at Monday = 0; holidays are (month, day).
WEEKEND_DAYS = (5, 6)
HOLIDAYS = ((1, 1), (7, 4), (12, 25))


def rpt_inventory_anomalies(stg_inventory_transactions: DataFrame) -> DataFrame:
    """Return movements whose absolute quantity is more than three standard deviations above the product's mean."""
    outliers_df = find_outliers(
        stg_inventory_transactions, "product_id", "abs(quantity)"
    )
    return outliers_df.filter("abs(quantity) > key_mean").selectExpr(
        *stg_inventory_transactions.columns,
        "key_mean AS avg_transaction_size",
        "key_stddev AS stddev_transaction_size",
        "'Large Transaction Anomaly' AS anomaly_type",
    )


def inventory_rule_anomalies(
    stock_movements: DataFrame,
    stock_counts: DataFrame,
    holidays: Iterable[tuple[int, int]] = HOLIDAYS,
) -> DataFrame:
    """Return one row per rule violated by each stock movement or stock count.

    Movement rules flag adjustments above 10% of the product's mean stock, weekend or holiday activity, and
    unit costs more than three standard deviations from the product's mean. Stock count rules flag negative stock
    and drops of more than 50% within a week.
    """
    cost_outliers_df = find_outliers(
        stock_movements, "product_id", "CAST(100 * unit_cost AS BIGINT)"
    )
    return union_all(
        [
            _find_movement_violations(stock_movements, stock_counts, holidays),
            _find_rule_violations(
                cost_outliers_df,
                "transaction_id",
                "transaction_date",
                {"unusual_cost": "true"},
            ),
            _find_stock_count_violations(stock_counts),
        ]
    )


def _find_movement_violations(
    movements: DataFrame, stock_counts: DataFrame, holidays: Iterable[tuple[int, int]]
) -> DataFrame:
    month_day = "100 * month(transaction_date) + day(transaction_date)"
    is_holiday = one_of(month_day, [100 * month + day for month, day in holidays])
    is_non_business_day = (
        f"{one_of('weekday(transaction_date)', WEEKEND_DAYS)} OR {is_holiday}"
    )
    is_adjustment = "transaction_type = 'adjustment'"
    rules = {
        "large_adjustment": f"{is_adjustment} AND abs(quantity) * times_counted > 0.1 * stock_sum",
        "off_day_activity": is_non_business_day,
    }
    stock_stats_df = stock_counts.groupBy("product_id").agg(
        *named(
            stock_sum="sum(quantity_on_hand)", times_counted="count(quantity_on_hand)"
        )
    )
    candidates_df = skew_join(
        movements.filter(f"{is_adjustment} OR {is_non_business_day}"),
        stock_stats_df,
        "product_id",
        "left",
    )
    return _find_rule_violations(
        candidates_df, "transaction_id", "transaction_date", rules
    )


def _find_stock_count_violations(stock_counts: DataFrame) -> DataFrame:
    rules = {
        "negative_inventory": "quantity_on_hand < 0",
        "rapid_depletion": """before.quantity_on_hand > 0
            AND 2 * quantity_on_hand < before.quantity_on_hand
            AND datediff(snapshot_date, before.snapshot_date) <= 7""",
    }
    previous_snapshot = previous_value("struct(snapshot_date, quantity_on_hand)")
    with_previous_df = along_timeline(
        stock_counts, **SNAPSHOT_ORDER, measures={"before": previous_snapshot}
    )
    return _find_rule_violations(
        with_previous_df, "snapshot_id", "snapshot_date", rules
    )


def _find_rule_violations(
    df: DataFrame, id_col: str, date_col: str, rules: Mapping[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(name)}, {condition}" for name, condition in rules.items()
    )
    return (
        df.selectExpr(
            "*", f"stack({len(rules)}, {stack_args}) AS (rule_name, is_broken)"
        )
        .filter("is_broken")
        .selectExpr(
            "rule_name",
            f"{id_col} AS source_id",
            "product_id",
            f"{date_col} AS event_date",
        )
    )
