"""Data quality jobs. Each reads a data directory and returns check results or violations."""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import literal, money
from tillhouse.operators.relations import union_all
from tillhouse.plans.shop import Shop
from tillhouse.quality import checks, declared, suite
from tillhouse.quality.gate import run_quality_gate
from tillhouse.quality.rejects import CLEANING_RULES, get_rejected_rows
from tillhouse.run import RunConfig
from tillhouse.sales.products import PERFORMANCE_INPUTS
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import QUARANTINE


def check_raw_layer(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Run the declared checks on the five raw shop sources."""
    return suite.run_checks(Shop(spark, data_dir, run).read, declared.RAW_CHECKS)


def check_silver_layer(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Run the declared checks on the five core staging models, including foreign key checks."""
    return suite.run_checks(Shop(spark, data_dir, run).read, declared.SILVER_CHECKS)


def check_gold_layer(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Run the declared checks on the five core gold tables."""
    return suite.run_checks(
        _materialize_shared_gold(Shop(spark, data_dir, run)), declared.GOLD_CHECKS
    )


def check_suite(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Run the declared checks on the raw, silver and gold layers in one job."""
    return suite.run_checks(
        _materialize_shared_gold(Shop(spark, data_dir, run)), declared.SHOP_CHECKS
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig = RunConfig(),
    departments: Sequence[str] = declared.DEPARTMENTS,
) -> DataFrame:
    """Run the range, freshness, unique-combination, SCD2 and label checks, reporting pass, warn or fail."""
    return run_quality_gate(Shop(spark, data_dir, run).read, run.as_of, departments)


def check_violations(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the null, duplicate and orphaned values that fail the raw and silver checks."""
    key_checks = [
        check
        for check in declared.RAW_CHECKS + declared.SILVER_CHECKS
        if check.name != "accepted_values"
    ]
    return suite.find_violations(Shop(spark, data_dir, run).read, key_checks)


def check_accepted_values(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the raw statuses, types and ratings that are not accepted values."""
    return suite.find_violations(
        Shop(spark, data_dir, run).read, declared.RAW_VALUE_CHECKS
    ).drop("check_name")


def check_relationships(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return foreign keys that are already orphaned in the raw sources, rather than orphaned by cleaning."""
    shop = Shop(spark, data_dir, run)
    violation_dfs = []
    for (table, column), (parent, parent_column) in declared.FOREIGN_KEYS.items():
        orphans_df = checks.check_relationships(
            shop.read(table), column, shop.read(parent), parent_column
        )
        violation_dfs.append(
            orphans_df.selectExpr(
                *_target_columns(table, column), f"{column} AS missing_id", "row_count"
            )
        )
    return union_all(violation_dfs)


def check_accepted_range(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the ratings, scores and percentages that are outside their accepted ranges."""
    shop = Shop(spark, data_dir, run)
    violation_dfs = []
    for (table, column), (lowest, highest) in declared.ACCEPTED_RANGES.items():
        out_of_range_df = checks.check_accepted_range(
            shop.read(table), column, lowest, highest
        )
        row_id_expr = f"{out_of_range_df.columns[0]} AS row_id"
        value_expr = f"{money(column)} AS offending_value"
        violation_dfs.append(
            out_of_range_df.selectExpr(
                *_target_columns(table, column), row_id_expr, value_expr, "side"
            )
        )
    return union_all(violation_dfs)


def check_unique_combination(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the customers who reviewed the same product more than once."""
    reviews_df = Shop(spark, data_dir, run).read("raw_reviews")
    return checks.check_unique_combination(
        reviews_df,
        ["product_id", "customer_id"],
        distinct_reviews="count(DISTINCT review_id)",
    )


def check_expression(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the inventory snapshots whose available quantity does not equal on hand minus reserved."""
    snapshots_df = Shop(spark, data_dir, run).read("stock_counts")
    return checks.check_expression(
        snapshots_df, f"quantity_available = {declared.EXPECTED_AVAILABLE}"
    ).selectExpr(
        "snapshot_id",
        "product_id",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        f"quantity_available - ({declared.EXPECTED_AVAILABLE}) AS difference",
    )


def check_recency(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Check inventory snapshot recency per product and overall. The overall row has a null ``product_id``."""
    snapshots_df = Shop(spark, data_dir, run).read("stock_counts")
    return checks.check_recency(
        snapshots_df,
        "snapshot_date",
        declared.MAX_COUNT_AGE_DAYS,
        run.as_of,
        "product_id",
    )


def check_single_primary(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the products that have more than one primary supplier."""
    product_suppliers_df = Shop(spark, data_dir, run).read("stg_product_suppliers")
    return checks.check_single_primary(
        product_suppliers_df, "product_id", "is_primary_supplier"
    )


def check_source_freshness(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Check the freshness of each source that receives updates, as of the start of the run date."""
    shop = Shop(spark, data_dir, run)
    now = datetime.combine(run.as_of, time.min)
    return union_all(
        checks.check_source_freshness(shop.read(table), column, now).selectExpr(
            *_target_columns(table, column), "*"
        )
        for table, column in declared.FRESHNESS_COLUMNS.items()
    )


def check_scd2_integrity(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the products whose inventory history has inverted intervals, duplicate keys or no current row."""
    history_df = Shop(spark, data_dir, run).read("dim_inventory_history")
    return checks.check_scd2_integrity(history_df, "product_id", "inventory_sk")


def silver_rejects(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write rows rejected by cleaning to one quarantine table per source, and list each with its reason."""
    shop = Shop(spark, data_dir, run)

    def quarantine_rejected_rows(source: str) -> DataFrame:
        source_df = shop.read(source)
        table = shop.warehouse.table(QUARANTINE, source)
        table.replace(get_rejected_rows(source_df, CLEANING_RULES[source]))
        return table.read().selectExpr(
            f"{literal(source)} AS table_name",
            f"{source_df.columns[0]} AS row_id",
            "failed_column",
            "reason",
        )

    return union_all(run_concurrently(spark, quarantine_rejected_rows, CLEANING_RULES))


def _materialize_shared_gold(shop: Shop) -> suite.TableLoader:
    """Materialize the two gold models used by both checks and checked reports, and return a table loader."""
    columns_by_model = {"fct_order_items": PERFORMANCE_INPUTS, "dim_customers": ["*"]}
    run_concurrently(
        shop.spark,
        lambda name: shop.compute_once(name, columns_by_model[name]),
        columns_by_model,
    )
    return shop.read


def _target_columns(table: str, column: str) -> list[str]:
    return [f"{literal(table)} AS table_name", f"{literal(column)} AS column_name"]
