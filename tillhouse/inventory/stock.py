"""Stock count models: inventory health, history and current stock levels."""

from pyspark.sql import DataFrame

from tillhouse.functions import classify, flag, money, named, percentage, ratio
from tillhouse.functions.dates import OPEN_END_DATE
from tillhouse.inventory.suppliers import get_primary_suppliers
from tillhouse.operators.joins import as_of_join, skew_join_condition
from tillhouse.operators.relations import Relation, SqlModel, select_sql
from tillhouse.operators.timeline import along_timeline, previous_value
from tillhouse.operators.versions import deduplicate
from tillhouse.sales.products import VELOCITY_DAYS
from tillhouse.sources.schemas import SCHEMAS

SNAPSHOT_COLUMNS = SCHEMAS["raw_inventory_snapshots"].names
SNAPSHOT_ORDER = {"key": "product_id", "day": "snapshot_date", "row_id": "snapshot_id"}
DEFAULT_LEAD_TIME_DAYS = 14

# Health status by available stock. Null when the quantity or reorder point needed to classify it is missing.
INVENTORY_HEALTH = classify(
    {
        "critical": "quantity_available = 0",
        "low": "quantity_available < reorder_point",
        "overstocked": "quantity_available > 3 * reorder_point",
        "healthy": "quantity_available >= reorder_point",
    }
)

# Percentage (0-100) of the supplier's lead time not covered by available stock.
STOCKOUT_RISK = f"""CASE
    WHEN quantity_available IS NULL THEN NULL
    WHEN quantity_available <= 0 THEN 100D
    WHEN days_of_supply IS NULL THEN 0D
    ELSE 100D * greatest(1D - days_of_supply / greatest(coalesce(lead_time_days, {DEFAULT_LEAD_TIME_DAYS}), 1), 0D)
END"""


@SqlModel
def stock_counts(raw_inventory_snapshots: Relation) -> str:
    """Add stock flags and health status to snapshots that have a product and date. Recounts are not deduplicated."""
    columns = [
        *SNAPSHOT_COLUMNS,
        f"{flag('quantity_available < reorder_point')} AS is_below_reorder_point",
        "quantity_available <=> 0 AS is_stockout",
        f"{INVENTORY_HEALTH} AS inventory_health",
    ]
    return select_sql(
        raw_inventory_snapshots,
        columns,
        ["product_id IS NOT NULL", "snapshot_date IS NOT NULL"],
    )


@SqlModel
def with_days_of_supply(stock: Relation, sales_velocity: Relation) -> str:
    """Add average daily units sold and days of supply. Days of supply is null for products with no sales."""
    return f"""
        SELECT
            stock.*,
            coalesce(sales.avg_daily_units, 0) AS avg_daily_units,
            {ratio(f"stock.quantity_available * {VELOCITY_DAYS}", "sales.total_sold", places=1)} AS days_of_supply
        FROM {stock} AS stock LEFT JOIN {sales_velocity} AS sales
            ON {skew_join_condition("stock.product_id", "sales.product_id")}
    """


@SqlModel
def stg_inventory_snapshots(stock_counts: Relation, sales_velocity: Relation) -> str:
    """Add days of supply and the change since the product's previous stock count, regardless of its age.

    As a view, this reflects new counts immediately, but new orders only once the ``sales_velocity`` table is refreshed.
    """
    lagged = along_timeline.sql(
        stock_counts,
        **SNAPSHOT_ORDER,
        measures={"before": previous_value("quantity_on_hand")},
    )
    columns = [
        *SNAPSHOT_COLUMNS,
        "days_of_supply",
        "is_below_reorder_point",
        "is_stockout",
        "quantity_on_hand - before AS wow_quantity_change",
        f"{percentage('quantity_on_hand - before', 'before')} AS wow_change_percentage",
        "inventory_health",
    ]
    return select_sql(
        f"({with_days_of_supply.sql(f'({lagged})', sales_velocity)})", columns
    )


def get_latest_stock_counts(stock_counts: DataFrame, *columns: str) -> DataFrame:
    """Return the snapshot date and the given columns from each product's latest stock count."""
    order_by = ["snapshot_date", "snapshot_id"]
    latest_counts = deduplicate(
        stock_counts.select("product_id", *order_by, *columns), ["product_id"], order_by
    )
    return latest_counts.select("product_id", "snapshot_date", *columns)


def get_daily_stock_counts(stock_counts: DataFrame, quantity_column: str) -> DataFrame:
    """Return the latest non-null value of ``quantity_column`` for each product and day.

    Per-product windows over the result are safe from skew, since each partition has at most one row per day.
    """
    return (
        stock_counts.filter(f"{quantity_column} IS NOT NULL")
        .groupBy("product_id", "snapshot_date")
        .agg(*named(**{quantity_column: f"max_by({quantity_column}, snapshot_id)"}))
    )


def dim_inventory_history(stock_counts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history where each count is valid from its date to the day before the product's next count.

    A count superseded on the same day gets an empty interval, so each date falls in exactly one interval.
    """
    next_date = previous_value("snapshot_date", newest_first=True)
    return along_timeline(
        stock_counts, **SNAPSHOT_ORDER, measures={"next_date": next_date}
    ).selectExpr(
        "md5(concat_ws('-', product_id, snapshot_date)) AS inventory_sk",
        "snapshot_id",
        "product_id",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_available",
        "inventory_health",
        "snapshot_date AS valid_from",
        f"coalesce(date_sub(next_date, 1), {OPEN_END_DATE}) AS valid_to",
        "next_date IS NULL AS is_current",
    )


def inventory_point_in_time(
    fct_order_items: DataFrame, dim_inventory_history: DataFrame
) -> DataFrame:
    """Join each order line to the history row valid on its order date. Lines before the first count get nulls."""
    intervals = dim_inventory_history.filter("valid_from <= valid_to").select(
        "product_id",
        "snapshot_id",
        "valid_from",
        "valid_to",
        "quantity_on_hand",
        "quantity_available",
        "inventory_health",
    )
    order_lines = fct_order_items.select("order_item_id", "product_id", "order_date")
    return as_of_join(order_lines, intervals, "product_id", "order_date", "valid_from")


def rpt_inventory_health(
    stock_counts: DataFrame,
    current_products: DataFrame,
    stg_product_suppliers: DataFrame,
    dim_suppliers: DataFrame,
    sales_velocity: DataFrame,
) -> DataFrame:
    """Report the latest stock, days of supply and reorder quantity for each current product with a stock count."""
    columns = [
        "quantity_on_hand",
        "quantity_available",
        "reorder_point",
        "inventory_health",
        "is_below_reorder_point",
    ]
    stock_levels = (
        get_latest_stock_counts(stock_counts, *columns, "reorder_quantity")
        .join(current_products, "product_id")
        .join(
            get_primary_suppliers(stg_product_suppliers, dim_suppliers),
            "product_id",
            "left",
        )
    )
    reorder_quantity = "greatest(0, reorder_quantity, minimum_order_quantity)"
    return with_days_of_supply(stock_levels, sales_velocity).selectExpr(
        "product_id",
        "product_name",
        "snapshot_date",
        *columns,
        "supplier_id",
        "supplier_tier",
        "lead_time_days",
        "avg_daily_units",
        "days_of_supply",
        f"{STOCKOUT_RISK} AS stockout_risk_score",
        f"IF(is_below_reorder_point, {money('quantity_on_hand * cost')}, 0) AS value_at_risk",
        f"IF(is_below_reorder_point, {reorder_quantity}, 0) AS recommended_reorder_quantity",
    )
