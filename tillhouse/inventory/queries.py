"""Entry points for inventory and supplier jobs. Each reads a data directory and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.inventory import (
    anomalies,
    incremental,
    planning,
    reconciliation,
    stock,
    suppliers,
    valuation,
)
from tillhouse.inventory.change_log import apply_as_of_filter, log_changes
from tillhouse.plans.shop import Shop
from tillhouse.run import RunConfig
from tillhouse.sources.upsert import KeyedTable
from tillhouse.sources.warehouse import AUDIT, GOLD


def stg_suppliers(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of cleaned suppliers, with contract status and lead time category."""
    return Shop(spark, data_dir, run).refresh("stg_suppliers")


def stg_product_suppliers(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of valid product-supplier links, comparing cost with retail price."""
    return Shop(spark, data_dir, run).refresh("stg_product_suppliers")


def stg_inventory_transactions(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of the cleaned stock ledger, with each product's running balance."""
    return Shop(spark, data_dir, run).refresh("stg_inventory_transactions")


def stg_inventory_snapshots(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of stock counts, with days of supply, week-over-week change and health status."""
    return Shop(spark, data_dir, run).refresh("stg_inventory_snapshots")


def dim_suppliers(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the supplier dimension: product count, average margin, tenure and tier."""
    return Shop(spark, data_dir, run).refresh("dim_suppliers")


def fct_inventory_movements(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the stock movement fact table with a full refresh."""
    return Shop(spark, data_dir, run).refresh("fct_inventory_movements")


def dim_inventory_history(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the SCD Type 2 history of stock levels."""
    return Shop(spark, data_dir, run).refresh("dim_inventory_history")


def rpt_inventory_health(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the report of each product's current stock, stockout risk and recommended reorder quantity."""
    return Shop(spark, data_dir, run).refresh("rpt_inventory_health")


def rpt_supplier_performance(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the supplier scorecard."""
    return Shop(spark, data_dir, run).refresh("rpt_supplier_performance")


def rpt_inventory_anomalies(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the report of movements that are unusually large for their product."""
    return Shop(spark, data_dir, run).refresh("rpt_inventory_anomalies")


def days_of_supply(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each product's days of supply from its latest available stock and current sales velocity."""
    shop = Shop(spark, data_dir, run)
    latest_counts = stock.get_latest_stock_counts(
        shop.read("stock_counts"), "quantity_available"
    )
    return stock.with_days_of_supply(latest_counts, shop.read("sales_velocity"))


def inventory_rule_anomalies(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the movements and stock counts flagged by any of the five anomaly rules."""
    return Shop(spark, data_dir, run).apply(anomalies.inventory_rule_anomalies)


def inventory_point_in_time(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Join each order line to the inventory history row valid on its order date."""
    return Shop(spark, data_dir, run).apply(stock.inventory_point_in_time)


def single_supplier_risk(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Flag the products that depend on exactly one supplier."""
    return Shop(spark, data_dir, run).apply(suppliers.single_supplier_risk)


def inventory_shortlists(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """List products near stockout, suppliers by margin, the latest anomalies and one product's history."""
    return Shop(spark, data_dir, run).apply(planning.inventory_shortlists)


def abc_analysis(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Classify products as A, B or C by their share of current inventory value."""
    return Shop(spark, data_dir, run).apply(planning.abc_analysis)


def economic_order_quantity(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the order quantity that minimizes ordering plus holding costs for each product."""
    return Shop(spark, data_dir, run).apply(planning.economic_order_quantity)


def demand_seasonality(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute a monthly demand index for each product and flag those with a seasonal peak."""
    return Shop(spark, data_dir, run).apply(planning.demand_seasonality)


def inventory_forecast(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Forecast each product's next stock count as the moving average of its last four."""
    return Shop(spark, data_dir, run).apply(planning.inventory_forecast)


def inventory_turnover(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute monthly inventory turnover and days of stock for each product."""
    return Shop(spark, data_dir, run).apply(planning.inventory_turnover)


def stockout_spells(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return each continuous period in which a product was out of stock."""
    return Shop(spark, data_dir, run).apply(planning.stockout_spells)


def ledger_snapshot_reconciliation(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Reconcile each stock count with that day's closing ledger balance."""
    return Shop(spark, data_dir, run).apply(
        reconciliation.ledger_snapshot_reconciliation
    )


def order_ledger_reconciliation(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Find mismatches between shipped order lines and the sales recorded in the ledger."""
    return Shop(spark, data_dir, run).apply(reconciliation.order_ledger_reconciliation)


def profit_at_historical_cost(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each order line's profit using the unit cost as of its order date."""
    return Shop(spark, data_dir, run).apply(reconciliation.profit_at_historical_cost)


def fifo_stock_valuation(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the value and age of each product's stock using FIFO costing."""
    return Shop(spark, data_dir, run).apply(valuation.fifo_stock_valuation)


def stockout_lost_sales(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Estimate the units and revenue lost to each stockout."""
    return Shop(spark, data_dir, run).apply(valuation.stockout_lost_sales)


def inventory_audit_trail(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the audit table of ledger rows changed by the last two months of loads."""
    shop = Shop(spark, data_dir, run)
    audit_table = shop.warehouse.table(AUDIT, "inventory_audit_trail")
    audit_table.replace(
        shop.apply(incremental.inventory_audit_trail, since=run.months_back(2))
    )
    return audit_table.read()


def inventory_change_log(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Log changes to six inventory models across runs at the start of the last two months and the current run."""
    shop = Shop(spark, data_dir, run)
    for months in (2, 1):
        log_changes(apply_as_of_filter(shop.on(run.months_back(months))))
    return log_changes(shop)


def movements_incremental_merge(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the stored movements after four monthly upserts of rows dated after the high-water mark."""
    stored = _replay_monthly_merges(
        Shop(spark, data_dir, run), "replayed_movements", lookback_days=0
    )
    return incremental.with_value_and_recency(stored)


def movements_lookback_merge(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Replay four monthly upserts with a 14-day lookback and diff the result against a full refresh."""
    shop = Shop(spark, data_dir, run)
    stored = _replay_monthly_merges(
        shop, "replayed_movements_with_lookback", lookback_days=14
    )
    return incremental.diff_against_full_refresh(stored, shop.read("stock_movements"))


def _replay_monthly_merges(shop: Shop, table: str, lookback_days: int) -> DataFrame:
    target = KeyedTable(shop.warehouse.table(GOLD, table), "transaction_id")
    run_dates = [shop.run.months_back(months) for months in (3, 2, 1)]
    incremental.replay_loads(
        target, shop.read("raw_inventory_transactions"), run_dates, lookback_days
    )
    return target.read()
