"""Builds that publish models in dependency order, run their data quality checks and report the results.

Each table is replaced atomically, so an interrupted build can be completed by rerunning it.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.functions import literal, money, money_or_zero, money_sum
from tillhouse.operators.relations import create_literal_df, union_all
from tillhouse.plans.models import MODELS, get_layer, with_upstream
from tillhouse.plans.shop import Shop
from tillhouse.quality import declared
from tillhouse.quality.profile import profile_columns
from tillhouse.quality.suite import (
    CHECK_KEY,
    Check,
    count_rows_and_run_checks,
    run_checks,
)
from tillhouse.run import RunConfig
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import seed
from tillhouse.sources.schemas import SHOP_SOURCES
from tillhouse.sources.warehouse import AUDIT, RAW

# Maps each of the shop's core models to the column summed for its control total.
CORE_MODELS = {
    "stg_customers": "customer_lifetime_value",
    "stg_orders": "total_amount",
    "stg_order_items": "line_total_after_discount",
    "stg_products": "price",
    "stg_marketing_campaigns": "spend",
    "dim_customers": "lifetime_revenue",
    "fct_orders": "net_revenue",
    "fct_order_items": "estimated_profit",
    "rpt_customer_metrics": "total_revenue",
    "rpt_product_performance": "net_revenue",
}

# The relations included in each subject area's build report.
AREAS = {
    "shop": (*SHOP_SOURCES, *CORE_MODELS),
    "categories": ("stg_categories", "dim_categories", "rpt_sales_by_category"),
    "reviews": (
        "stg_reviews",
        "fct_reviews",
        "rpt_product_ratings",
        "rpt_customer_review_activity",
    ),
    "inventory": (
        "stg_suppliers",
        "stg_product_suppliers",
        "stg_inventory_transactions",
        "stg_inventory_snapshots",
        "dim_suppliers",
        "fct_inventory_movements",
        "dim_inventory_history",
        "rpt_inventory_health",
        "rpt_supplier_performance",
        "rpt_inventory_anomalies",
    ),
}


def seed_raw_tables(
    spark: SparkSession,
    csv_dir: str,
    run: RunConfig = RunConfig(),
    sources: Sequence[str] = SHOP_SOURCES,
) -> DataFrame:
    """Overwrite raw tables from their CSV files and profile every column of the stored data."""
    shop = Shop(spark, run=run)
    seed(shop.warehouse, csv_dir, sources)
    return profile_columns({name: shop.read(name) for name in sources})


def run_models(
    shop: Shop, layer: str | None = None, model: str | None = None, area: str = "shop"
) -> DataFrame:
    """Publish an area's models, or any single model and its upstream models, optionally filtered by layer.

    Returns one row of metrics per published model, computed by reading it back. Only core models have a control total.
    """
    candidates = with_upstream([model]) if model else AREAS[area]
    model_names = [
        name
        for name in candidates
        if name in MODELS and layer in (None, get_layer(name))
    ]
    if not model_names:
        raise ValueError(f"no model matches layer={layer} and model={model}")

    def publish_and_summarize(name: str) -> DataFrame:
        shop.publish(name, after=model_names)
        control_total = (
            money_or_zero(money_sum(CORE_MODELS[name]))
            if name in CORE_MODELS
            else money("NULL")
        )
        return shop.read(name).selectExpr(
            f"{literal(name)} AS model_name",
            f"{literal(get_layer(name))} AS layer",
            f"{literal(shop.warehouse.materialization(get_layer(name), name))} AS materialization",
            "count(*) AS row_count",
            f"{control_total} AS control_total",
        )

    return union_all(run_concurrently(shop.spark, publish_and_summarize, model_names))


def check_tables(
    shop: Shop, layer: str | None = None, table: str | None = None, area: str = "shop"
) -> DataFrame:
    """Run the data quality checks for an area or any single table, optionally filtered by layer."""
    tables = [
        name
        for name in ([table] if table else AREAS[area])
        if layer in (None, get_layer(name))
    ]
    checks = [
        check for check in declared.all_checks(shop.run.as_of) if check.table in tables
    ]
    if not checks:
        raise ValueError(f"no checks match layer={layer} and table={table}")
    return run_checks(shop.read, checks)


def medallion_build(
    spark: SparkSession, csv_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Build the shop end to end: load the five CSV sources, publish the core models and run all their checks."""
    return build_area(Shop(spark, run=run), "shop", csv_dir)


def build_area(
    shop: Shop, area: str, csv_dir: str | None = None, full_refresh: bool = False
) -> DataFrame:
    """Publish a subject area and its upstream models, checking the area's relations as soon as they are published.

    If ``csv_dir`` is given, the area's sources are loaded from it first. Incremental models are merged unless
    ``full_refresh`` is set. Failed checks don't stop the build. Check results overwrite ``audit.<area>_checks``,
    and the returned DataFrame summarizes them in one row per relation.
    """
    area_tables = AREAS[area]
    checks = [
        check
        for check in declared.all_checks(shop.run.as_of)
        if check.table in area_tables
    ]
    required_tables = with_upstream(
        [*area_tables, *(check.parent for check in checks if check.parent)]
    )
    if csv_dir and shop.data_dir:
        raise ValueError(
            "a build takes its sources from CSV files or from a data folder, not from both"
        )
    if csv_dir:
        seed(
            shop.warehouse,
            csv_dir,
            [name for name in required_tables if get_layer(name) == RAW],
        )

    def publish(name: str) -> None:
        shop.publish(name, after=required_tables, incremental=not full_refresh)

    def publish_and_check(tables: list[str]) -> dict[str, tuple[int, list[Row]]]:
        group_checks = [check for check in checks if check.table in tables]
        run_concurrently(
            shop.spark,
            publish,
            [*tables, *(check.parent for check in group_checks if check.parent)],
        )
        return count_rows_and_run_checks(shop.read, tables, group_checks)

    # The last relations have the longest dependency chains, so start them first.
    groups = _group_related_tables(area_tables[::-1], checks)
    return _record_check_results(
        shop, area, ChainMap(*run_concurrently(shop.spark, publish_and_check, groups))
    )


def _group_related_tables(
    tables: Sequence[str], checks: Sequence[Check]
) -> list[list[str]]:
    """Group tables involved in foreign key checks by layer, so that each group scans a parent table once.

    Every other table gets its own group: it has no scan to share and would only make a shared group's tasks larger.
    """
    foreign_key_tables = {
        name for check in checks if check.parent for name in (check.table, check.parent)
    }
    groups = {}
    for name in tables:
        groups.setdefault(
            get_layer(name) if name in foreign_key_tables else name, []
        ).append(name)
    return list(groups.values())


def _record_check_results(
    shop: Shop, area: str, results_by_table: Mapping[str, tuple[int, list[Row]]]
) -> DataFrame:
    """Write all check results to the audit table and return a summary per relation."""
    results = [
        result
        for _, table_results in results_by_table.values()
        for result in table_results
    ]
    audit_df = create_literal_df(
        shop.spark,
        results,
        **dict.fromkeys(CHECK_KEY, "STRING"),
        failures="BIGINT",
        status="STRING",
    )
    shop.warehouse.table(AUDIT, f"{area}_checks").replace(audit_df.coalesce(1))

    summary_rows = []
    for name in AREAS[area]:
        row_count, table_results = results_by_table[name]
        failures = [result.failures for result in table_results if result.failures]
        summary_rows.append(
            (
                name,
                get_layer(name),
                row_count,
                len(table_results),
                len(failures),
                sum(failures),
            )
        )
    count_schema = dict.fromkeys(
        ["row_count", "checks_run", "checks_failed", "failures"], "BIGINT"
    )
    return create_literal_df(
        shop.spark, summary_rows, table_name="STRING", layer="STRING", **count_schema
    )
