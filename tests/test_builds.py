"""Tests that builds publish the expected tables and views, and can be safely interrupted and rerun."""

import pytest

from tests.helpers import (
    VALID_ROWS,
    Stopped,
    row_multiset,
    index_by_key,
    source,
    stopping_before_commit,
    write_sources,
)
from tillhouse.cli import main
from tillhouse.plans import builds, queries
from tillhouse.plans.models import MODELS, get_dependencies, with_upstream
from tillhouse.plans.shop import Shop
from tillhouse.quality import suite
from tillhouse.quality.declared import FRESHNESS_COLUMNS
from tillhouse.run import RunConfig
from tillhouse.sources.csv_files import csv_path, write_csv
from tillhouse.sources.parquet import source_path
from tillhouse.sources.schemas import SCHEMAS, SHOP_SOURCES
from tillhouse.sources.warehouse import RAW


@pytest.fixture(scope="module")
def csv_dir(spark, tmp_path_factory) -> str:
    """Return a directory of CSV files with one valid row per shop source."""
    directory = str(tmp_path_factory.mktemp("csv"))
    for name in SHOP_SOURCES:
        write_csv(source(spark, name, {}), csv_path(directory, name))
    return directory


def test_model_dependencies_exist_and_are_topologically_sorted():
    build_order = with_upstream(MODELS)
    assert set(build_order) - set(MODELS) <= {*SCHEMAS, "raw_customer_exports"}
    for name, model in MODELS.items():
        assert all(
            build_order.index(dep) < build_order.index(name)
            for dep in get_dependencies(model.function)
        )


def test_interrupted_build_completes_on_rerun_and_valid_data_passes_checks(
    spark, csv_dir, tmp_path
):
    config = RunConfig(warehouse_dir=str(tmp_path))
    with stopping_before_commit("gold.fct_order_items"), pytest.raises(Stopped):
        builds.medallion_build(spark, csv_dir, config)
    assert not (tmp_path / "gold" / "rpt_product_performance").exists()

    report_df = builds.medallion_build(spark, csv_dir, config)
    assert index_by_key(
        report_df, "table_name", "row_count", "failures"
    ) == dict.fromkeys(builds.AREAS["shop"], (1, 0))
    assert row_multiset(spark.table("audit.shop_checks"), "status") == {("pass",): 56}
    refresh_timestamps = {
        spark.table(f"{MODELS[name].layer}.{name}").first().refreshed_at
        for name in builds.CORE_MODELS
    }
    assert len(refresh_timestamps) == 1


def test_build_checks_scan_each_relation_once(spark, csv_dir, monkeypatch):
    plans = []
    original_materialize = suite.materialize_in_small_tasks

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(suite, "materialize_in_small_tasks", capture_plan)
    builds.medallion_build(spark, csv_dir)
    assert "".join(plans).count("FileScan") == len(builds.AREAS["shop"])


def test_views_reflect_raw_changes_immediately_and_tables_refresh_on_next_run(
    spark, tmp_path
):
    config = RunConfig(warehouse_dir=str(tmp_path))
    raw_orders = Shop(spark, run=config).warehouse.table(RAW, "raw_orders")
    raw_orders.replace(source(spark, "raw_orders", {}))
    published_df = builds.run_models(Shop(spark, run=config), model="rpt_monthly_sales")
    assert index_by_key(published_df, "model_name", "materialization") == {
        "stg_orders": "view",
        "rpt_monthly_sales": "table",
    }

    raw_orders.replace(source(spark, "raw_orders", {}, {"order_id": 2}))
    assert spark.table("silver.stg_orders").count() == 2
    assert spark.table("gold.rpt_monthly_sales").first().order_count == 1

    builds.run_models(Shop(spark, run=config), model="rpt_monthly_sales")
    assert row_multiset(spark.table("gold.rpt_monthly_sales"), "order_count") == {
        (2,): 1
    }


def test_publishes_only_selected_layer(spark, one_row_dir, tmp_path):
    published_df = builds.run_models(
        Shop(spark, one_row_dir, RunConfig(warehouse_dir=str(tmp_path))), layer="silver"
    )
    assert row_multiset(published_df, "layer", "materialization") == {
        ("silver", "view"): 5
    }
    assert not (tmp_path / "gold").exists()


def test_report_reads_published_fact_table(spark, one_row_dir):
    shop = Shop(spark, one_row_dir)
    shop.publish("fct_order_items")
    input_files = " ".join(shop.read("rpt_product_performance").inputFiles())
    assert (
        "/gold/fct_order_items/" in input_files and "raw_order_items" not in input_files
    )


def test_incremental_inventory_build_matches_full_build_after_late_rows_corrections_and_voids(
    spark, tmp_path
):
    config = RunConfig(warehouse_dir=str(tmp_path / "warehouse"))
    valid_sources = dict.fromkeys(VALID_ROWS, [{}])
    march_rows = [
        {"transaction_id": n, "quantity": 10, "loaded_at": f"2025-03-0{n}"}
        for n in (1, 2, 3, 4)
    ]
    april_rows = [
        {"loaded_at": "2025-04-02", "unit_cost": 1} | change
        for change in [
            {"transaction_id": 1, "quantity": None},
            {"transaction_id": 2, "quantity": 20},
            {"transaction_id": 5, "quantity": 100, "transaction_date": "2025-02-01"},
            {"transaction_id": 6, "quantity": 5, "transaction_date": "2025-04-01"},
        ]
    ]
    april_sources = {
        "raw_inventory_transactions": march_rows + april_rows,
        "raw_products": [{"product_name": "renamed"}],
    }
    for name, overrides in {
        "march": {"raw_inventory_transactions": march_rows},
        "april": april_sources,
    }.items():
        data_dir = write_sources(tmp_path / name, **valid_sources | overrides)
        queries.inventory_mart_build(spark, data_dir, config)

    fact_df = spark.table("gold.fct_inventory_movements")
    assert index_by_key(fact_df, "transaction_id", "running_inventory_balance") == {
        5: 100,
        2: 120,
        3: 130,
        4: 140,
        6: 145,
    }
    for name in builds.AREAS["inventory"]:
        expected_df = Shop(spark, data_dir).read(name)
        assert row_multiset(
            spark.table(f"{MODELS[name].layer}.{name}"), *expected_df.columns
        ) == row_multiset(expected_df)


def test_movement_fact_reprocesses_earlier_loads_only_on_full_refresh_or_added_rows(
    spark, tmp_path
):
    def publish(batch_name: str, *january_rows: dict, incremental: bool = True) -> dict:
        transactions = [
            {"transaction_id": 9},
            *(row | {"loaded_at": "2025-01-01"} for row in january_rows),
        ]
        data_dir = write_sources(
            tmp_path / batch_name, raw_inventory_transactions=transactions
        )
        shop = Shop(
            spark, data_dir, RunConfig(warehouse_dir=str(tmp_path / "warehouse"))
        )
        shop.publish("fct_inventory_movements", incremental=incremental)
        return index_by_key(
            shop.read("fct_inventory_movements"), "transaction_id", "quantity"
        )

    assert (
        publish("first", {"quantity": 1})
        == publish("altered", {"quantity": 2})
        == {1: 1, 9: 1}
    )
    assert publish("refreshed", {"quantity": 2}, incremental=False) == {1: 2, 9: 1}
    assert publish("grown", {"quantity": 3}, {"transaction_id": 2}) == {
        1: 3,
        2: 1,
        9: 1,
    }


@pytest.mark.parametrize(
    "command",
    ["build shop", "run", "seed --csv x", "merge --run-number 1", "log-changes"],
)
def test_cli_write_commands_require_warehouse(command, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert "required: --warehouse" in capsys.readouterr().err


def test_quality_gate_exits_nonzero_on_failures_but_not_warnings(
    spark, tmp_path, capsys
):
    data_dir = write_sources(
        tmp_path,
        raw_categories=[{"department": "attic"}],
        **{
            name: [{column: "2025-06-28"}] for name, column in FRESHNESS_COLUMNS.items()
        },
    )
    gate_args = ["gate", "--data", data_dir, "--as-of"]
    assert main([*gate_args, "2025-07-01", "--department", "attic"]) == 0
    assert "13 pass, 8 warn, 0 fail" in capsys.readouterr().out
    assert main([*gate_args, "2025-07-09"]) == 1
    assert "12 pass, 0 warn, 9 fail" in capsys.readouterr().out


def test_cli_seeds_single_source_and_exits_nonzero_on_failed_checks(
    spark, csv_dir, awkward_dir, tmp_path
):
    common_args = ["--warehouse", str(tmp_path)]
    assert main(["seed", "--csv", csv_dir, "--source", "raw_orders", *common_args]) == 0
    assert [directory.name for directory in (tmp_path / "raw").iterdir()] == [
        "raw_orders"
    ]
    assert main(["check", "--table", "raw_orders", *common_args]) == 0
    assert (
        main(
            [
                "check",
                "--layer",
                "raw",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 13


def test_cli_runs_job_with_as_of_date(spark, one_row_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "current_customers",
                "--data",
                one_row_dir,
                "--as-of",
                "2025-01-11",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).first().days_since_signup == 10


def test_cli_lists_jobs_and_lineage(capsys):
    assert main(["jobs"]) == main(["models"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "abc_analysis" in stdout
        and "gold.dim_customers <- stg_customers, stg_orders" in stdout
    )


def test_cli_streams_merges_and_lists_unused_directories(
    spark, one_row_dir, tmp_path, capsys
):
    common_args = [
        "--data",
        one_row_dir,
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database-prefix",
        "dev_",
    ]
    source(spark, "raw_orders", {}, {}).write.parquet(
        source_path(tmp_path, "raw_orders")
    )
    assert (
        main(["stream", "daily_sales", "--landing", str(tmp_path), *common_args]) == 0
    )
    assert spark.table("dev_gold.daily_sales").first().order_rows == 2

    assert main(["merge", "--run-number", "1", *common_args]) == 0
    assert main(["merge", "--run-number", "2", "--full-refresh", *common_args]) == 0
    assert row_multiset(spark.table("dev_gold.merged_movements"), "last_run") == {
        (2,): 1
    }

    capsys.readouterr()
    assert main(["unused", *common_args]) == 0
    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert "/gold/merged_movements/" in unused_dir


def test_cli_builds_area_and_runs_model(spark, one_row_dir, tmp_path):
    common_args = ["--data", one_row_dir, "--warehouse", str(tmp_path)]
    assert main(["build", "categories", *common_args]) == 0
    assert main(["run", "--model", "fct_reviews", *common_args]) == 0
    assert (
        main(
            [
                "check",
                "--area",
                "reviews",
                "--layer",
                "silver",
                *common_args,
                "--output",
                str(tmp_path / "checks"),
            ]
        )
        == 0
    )
    assert row_multiset(spark.read.parquet(str(tmp_path / "checks")), "table_name") == {
        ("stg_reviews",): 9
    }
    gold_tables = {directory.name for directory in (tmp_path / "gold").iterdir()}
    assert gold_tables == {"dim_categories", "rpt_sales_by_category", "fct_reviews"}


def test_invalid_requests_raise_errors(spark, one_row_dir, csv_dir):
    shop = Shop(spark, one_row_dir)
    with pytest.raises(ValueError, match="no model matches"):
        builds.run_models(shop, layer="gold", model="stg_orders")
    with pytest.raises(ValueError, match="no checks match"):
        builds.check_tables(shop, table="stg_order")
    with pytest.raises(ValueError, match="not from both"):
        builds.build_area(shop, "shop", csv_dir)
    with pytest.raises(FileNotFoundError, match="raw_orders has not been written"):
        Shop(spark).read("stg_orders")
