"""Test physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from tests.helpers import source
from tillhouse.customers.exports import EXPORTS_TABLE, load_exports
from tillhouse.functions import named
from tillhouse.inventory.ledger import ledger_timeline
from tillhouse.jobs import JOBS
from tillhouse.operators.timeline import BLOCK_ROWS
from tillhouse.plans.models import MODELS, with_upstream
from tillhouse.plans.shop import Shop


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def shop(spark, sample_dir, configure) -> Shop:
    """Return a Shop with automatic broadcast joins disabled to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return Shop(spark, sample_dir)


@pytest.mark.parametrize("model", MODELS)
def test_models_avoid_cross_joins_python_udfs_and_single_partition_sorts(shop, model):
    if EXPORTS_TABLE in with_upstream([model]):
        load_exports(shop.warehouse, shop.read("customer_export_lines"))
    plan = get_physical_plan(shop.read(model))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    # The only single-partition sort ranks categories, whose cardinality doesn't grow with data volume.
    assert len(re.findall(r"Sort .*\n.*Exchange SinglePartition", plan)) == (
        model == "rpt_sales_by_category"
    )


@pytest.mark.parametrize(
    # Apart from the order items fact, only the raw and silver checks scan raw_order_items.
    ("job", "line_scans"),
    [("rpt_product_performance", 1), ("check_gold_layer", 1), ("check_suite", 3)],
)
def test_order_items_fact_is_computed_once(spark, shop, monkeypatch, job, line_scans):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(JOBS[job](spark, shop.data_dir)))
    assert len(re.findall("FileScan .*raw_order_items", "".join(plans))) == line_scans


def test_sales_velocity_prunes_columns_and_pushes_down_filters(shop):
    plan = get_physical_plan(shop.read("sales_velocity"))
    assert "GreaterThanOrEqual(order_date,2025-06-01)" in plan
    assert not re.search("shipping_address|first_name|product_name", plan)


@pytest.mark.parametrize("fact", ["fct_orders", "fct_order_items"])
def test_derived_columns_are_not_shuffled(spark, one_row_dir, configure, fact):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    post_join_plan, pre_join_plan = get_physical_plan(
        Shop(spark, one_row_dir).read(fact)
    ).split("Exchange", 1)
    derived_pattern = "order_year|order_month|order_quarter|order_day_of_week|subtotal_amount|discount_percentage|has_discount"
    assert re.search(derived_pattern, post_join_plan) and not re.search(
        derived_pattern, pre_join_plan
    )


def test_join_key_filter_is_pushed_down_to_both_sides_of_skew_join(shop):
    assert (
        get_physical_plan(shop.read("fct_order_items").where("order_id = 5")).count(
            "EqualTo(order_id,5)"
        )
        == 2
    )


def test_unused_running_balance_is_pruned_from_plan(shop):
    plan = get_physical_plan(
        shop.read("stg_inventory_transactions").drop("running_inventory_balance")
    )
    assert "Window" not in plan and plan.count("Exchange") == 1


def test_ledger_deduplication_shuffle_is_reused_across_branches(shop):
    df = shop.read("rpt_inventory_anomalies")
    df.collect()
    final_plan = get_physical_plan(df).split("\n+- == Initial Plan ==")[0]
    assert (
        len(re.findall(r"\+- Exchange hashpartitioning\(transaction_id", final_plan))
        == 1
    )


@pytest.mark.parametrize(
    "spread",
    [
        "transaction_id",
        "IF(transaction_id = 7, 5000000000, transaction_id)",
        "xxhash64(transaction_id)",
    ],
)
def test_ledger_timeline_splits_skewed_product_day_across_partitions(
    spark, configure, spread
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    row_count = 12 * BLOCK_ROWS
    ledger_df = (
        source(spark, "raw_inventory_transactions", {})
        .withColumn("transaction_id", expr(f"explode(sequence(1L, {row_count}))"))
        .withColumn(
            "product_id", expr("IF(transaction_id % 10 = 0, transaction_id, 1)")
        )
        .withColumn("transaction_id", expr(spread))
    )
    partition_stats = (
        ledger_timeline(ledger_df)
        .groupBy(spark_partition_id())
        .agg(
            *named(
                rows="count(*)",
                balance="max(running_inventory_balance)",
                rank="max(transaction_recency_rank)",
            )
        )
        .toPandas()
    )
    assert (
        partition_stats.rows.sum() == row_count
        and partition_stats.rows.max() < row_count / 4
    )
    assert (
        partition_stats.balance.max()
        == partition_stats["rank"].max()
        == 0.9 * row_count
    )
