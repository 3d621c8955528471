"""Inventory planning and replenishment analyses."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from tillhouse.functions import classify, days_until, literal, money, month_start, named
from tillhouse.inventory.stock import get_daily_stock_counts, get_latest_stock_counts
from tillhouse.operators.ordering import running_totals, with_position
from tillhouse.operators.relations import union_all

STOCKOUT_THRESHOLD_DAYS = 7
SNAPSHOT_WINDOW = "PARTITION BY product_id ORDER BY snapshot_date"

# ABC class, based on the cumulative share of inventory value held by higher-valued products.
ABC_CLASS = classify(
    {"A": "value_before < 0.2 * value_total", "B": "value_before < 0.5 * value_total"},
    otherwise="C",
)


def abc_analysis(stock_counts: DataFrame, current_products: DataFrame) -> DataFrame:
    """Classify products by descending inventory value: A until 20% of the total is reached, B until 50%, then C."""
    inventory_values = (
        get_latest_stock_counts(stock_counts, "quantity_on_hand")
        .join(current_products, "product_id")
        .filter("quantity_on_hand > 0 AND cost > 0")
        .selectExpr(
            "product_id", f"{money('quantity_on_hand * cost')} AS inventory_value"
        )
    )
    order_by = [desc("inventory_value"), "product_id"]
    return running_totals(
        inventory_values, {"products": "1", "value": "inventory_value"}, order_by
    ).selectExpr(
        "product_id",
        "inventory_value",
        "products_before + 1 AS value_position",
        "CAST(value_before AS DOUBLE) / CAST(value_total AS DOUBLE) AS share_before",
        f"{ABC_CLASS} AS abc_class",
    )


def economic_order_quantity(
    current_products: DataFrame,
    fct_order_items: DataFrame,
    as_of: date,
    order_cost: float = 50,
    holding_rate: float = 0.25,
) -> DataFrame:
    """Compute the order quantity that minimizes ordering plus holding costs, using trailing 365-day demand.

    The annual holding cost per unit is ``holding_rate`` times the unit cost.
    """
    demand = (
        fct_order_items.filter(
            f"order_date >= {literal(as_of - timedelta(365))} AND order_date < {literal(as_of)}"
        )
        .groupBy("product_id")
        .agg(*named(units="sum(quantity)"))
    )
    eoq = f"sqrt(2D * coalesce(units, 0) * {order_cost} / ({holding_rate} * cost))"
    return current_products.join(demand, "product_id", "left").selectExpr(
        "product_id",
        "cost",
        "coalesce(units, 0) AS annual_demand",
        f"IF(cost > 0, {eoq}, NULL) AS eoq",
    )


def demand_seasonality(
    fct_order_items: DataFrame, peak_index: float = 2, min_units: int = 120
) -> DataFrame:
    """Return 12 rows per sold product: units sold in each calendar month, indexed to the product's monthly mean.

    A product is seasonal if its highest index is at least ``peak_index`` and it sold at least ``min_units`` in total.
    """
    monthly_sums = ", ".join(
        f"sum(IF(order_month = {month}, quantity, 0))" for month in range(1, 13)
    )
    is_seasonal = (
        f"12 * array_max(months) >= {peak_index} * units AND units >= {min_units}"
    )
    return (
        fct_order_items.groupBy("product_id")
        .agg(*named(months=f"array({monthly_sums})", units="sum(quantity)"))
        .selectExpr("*", "posexplode(months) AS (position, units_sold)")
        .selectExpr(
            "product_id",
            "position + 1 AS month_of_year",
            "units_sold",
            "12 * units_sold / units AS seasonal_index",
            "CAST(array_position(months, array_max(months)) AS INT) AS peak_month",
            f"{is_seasonal} AS is_seasonal",
        )
    )


def inventory_forecast(stock_counts: DataFrame, periods: int = 4) -> DataFrame:
    """Compute a one-step moving average forecast over each product's last ``periods`` stock counts, and its error."""
    rolling_window = f"{SNAPSHOT_WINDOW} ROWS {periods - 1} PRECEDING"
    forecast = f"avg(quantity_on_hand) OVER ({rolling_window})"
    return get_daily_stock_counts(stock_counts, "quantity_on_hand").selectExpr(
        "*",
        f"CAST(count(*) OVER ({rolling_window}) AS INT) AS periods_used",
        f"{forecast} AS forecast_next",
        f"lead(quantity_on_hand) OVER ({SNAPSHOT_WINDOW}) - {forecast} AS forecast_error",
    )


def inventory_turnover(
    stock_counts: DataFrame, stock_movements: DataFrame
) -> DataFrame:
    """Compute inventory turnover and days of stock for each product and month that has a stock count."""
    monthly_stock = (
        get_daily_stock_counts(stock_counts, "quantity_on_hand")
        .groupBy("product_id", *named(month_start=month_start("snapshot_date")))
        .agg(*named(avg_on_hand="avg(quantity_on_hand)"))
    )
    monthly_sales = (
        stock_movements.filter("transaction_type = 'sale'")
        .groupBy("product_id", *named(month_start=month_start("transaction_date")))
        .agg(*named(units_sold="sum(abs(quantity))"))
    )
    return (
        monthly_stock.join(monthly_sales, ["product_id", "month_start"], "left")
        .fillna({"units_sold": 0})
        .selectExpr(
            "*", "IF(avg_on_hand > 0, units_sold / avg_on_hand, NULL) AS turnover"
        )
        .selectExpr(
            "*",
            "IF(turnover > 0, day(last_day(month_start)) / turnover, NULL) AS days_of_stock",
        )
    )


def stockout_spells(stock_counts: DataFrame, as_of: date) -> DataFrame:
    """Group consecutive counts with no available stock into stockout periods. Open periods run until ``as_of``."""
    daily_counts = get_daily_stock_counts(
        stock_counts, "quantity_available"
    ).selectExpr(
        "*",
        f"count_if(quantity_available <> 0) OVER ({SNAPSHOT_WINDOW}) AS spell",
        f"lead(snapshot_date) OVER ({SNAPSHOT_WINDOW}) AS next_date",
    )
    return (
        daily_counts.filter("quantity_available = 0")
        .groupBy("product_id", "spell")
        .agg(
            *named(
                spell_start="min(snapshot_date)",
                snapshot_count="count(*)",
                ended_on="max_by(next_date, snapshot_date)",
            )
        )
        .selectExpr(
            "* EXCEPT (spell)",
            f"coalesce(datediff(ended_on, spell_start), {days_until('spell_start', as_of)}) AS duration_days",
        )
    )


def inventory_shortlists(
    rpt_inventory_health: DataFrame,
    dim_suppliers: DataFrame,
    rpt_inventory_anomalies: DataFrame,
    dim_inventory_history: DataFrame,
    product_id: int | None = None,
) -> DataFrame:
    """Build four ranked lists: products near stockout, suppliers by margin, latest anomalies and a product's history.

    If ``product_id`` is omitted, the history list uses the lowest product ID.
    """
    selected_id = (
        dim_inventory_history.selectExpr("min(product_id)").scalar()
        if product_id is None
        else product_id
    )
    history = dim_inventory_history.filter(col("product_id") == selected_id)
    near_stockout = rpt_inventory_health.filter(
        f"days_of_supply < {STOCKOUT_THRESHOLD_DAYS}"
    )
    entries = union_all(
        [
            _entries(
                "running_out",
                near_stockout,
                "product_id",
                "snapshot_date",
                "days_of_supply",
                "score",
            ),
            _entries(
                "supplier_margins",
                dim_suppliers,
                "supplier_id",
                "NULL",
                "avg_margin_percentage",
                "-score",
            ),
            _entries(
                "newest_anomalies",
                rpt_inventory_anomalies,
                "transaction_id",
                "transaction_date",
                "quantity",
                "-day",
            ),
            _entries(
                "product_history",
                history,
                "snapshot_id",
                "valid_from",
                "quantity_on_hand",
                "day",
            ),
        ]
    )
    ranked = with_position(
        entries,
        "list_position",
        [asc_nulls_last("sort_key"), "entity_id"],
        ["list_name"],
    )
    return ranked.select(
        "list_name", "list_position", "entity_id", "event_date", "score"
    )


def _entries(
    list_name: str,
    df: DataFrame,
    entity_id: str,
    event_date: str,
    score: str,
    sort_expr: str,
) -> DataFrame:
    """Project rows to the shortlist schema. ``sort_expr`` is SQL over ``score`` and ``day`` (days since epoch)."""
    return df.selectExpr(
        f"{literal(list_name)} AS list_name",
        f"{entity_id} AS entity_id",
        f"CAST({event_date} AS DATE) AS event_date",
        f"{money(score)} AS score",
        f"unix_date({event_date}) AS day",
    ).selectExpr("* EXCEPT (day)", f"{money(sort_expr)} AS sort_key")
