"""Tests that the change log records each difference between successive runs exactly once."""

from collections import Counter
from datetime import date, timedelta

import duckdb
import pytest

from tests.helpers import (
    Stopped,
    row_multiset,
    measure_shuffle_bytes,
    stopping_before_commit,
    write_sources,
)
from tillhouse.inventory.change_log import AS_OF_COLUMNS, TRACKED_MODELS, log_changes
from tillhouse.inventory.queries import inventory_change_log
from tillhouse.plain_sql import load_plain_sql
from tillhouse.plans.shop import Shop
from tillhouse.run import DEFAULT_RUN_DATE, RunConfig
from tillhouse.sources.parquet import source_path
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.warehouse import AUDIT


def compute_reference_rows(data_dir: str, day: date) -> dict[tuple[str, int], dict]:
    """Run each tracked model's reference SQL as of `day` and return its rows, with non-DOUBLE columns as strings."""
    rows, statements = {}, load_plain_sql()
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            source = conn.read_parquet(source_path(data_dir, name))
            if name in AS_OF_COLUMNS and day < DEFAULT_RUN_DATE:
                source = source.filter(
                    f"({AS_OF_COLUMNS[name]} >= DATE '{day}') IS NOT TRUE"
                )
            source.create_view(name)
        for name, key in TRACKED_MODELS.items():
            statement = (
                statements[name]
                .replace("2025-06-01", str(day - timedelta(30)))
                .replace("2025-07-01", str(day))
            )
            model = conn.sql(statement)
            casts = [
                f"{col}::VARCHAR AS {col}"
                for col, dtype in zip(model.columns, model.types)
                if dtype != "DOUBLE"
            ]
            rows |= {
                (name, int(row[key])): row
                for row in model.select(", ".join(casts)).to_arrow_table().to_pylist()
            }
    return rows


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir", "empty_dir"])
def test_change_log_matches_reference_across_three_runs(spark, request, shop):
    data_dir, old_rows, expected = request.getfixturevalue(shop), {}, []
    for day in (date(2025, 5, 1), date(2025, 6, 1), DEFAULT_RUN_DATE):
        new_rows = compute_reference_rows(data_dir, day)
        expected += [
            (day, *key, "inserted" if key in new_rows else "deleted", None, None, None)
            for key in old_rows.keys() ^ new_rows
        ]
        expected += [
            (day, *key, "updated", column, old_rows[key][column], value)
            for key in old_rows.keys() & new_rows
            for column, value in new_rows[key].items()
            if value != old_rows[key][column]
        ]
        old_rows = new_rows
    assert row_multiset(inventory_change_log(spark, data_dir)) == Counter(expected)


def test_next_run_recovers_interrupted_log_and_reruns_are_idempotent(spark, tmp_path):
    def run_change_log(day: int, name: str) -> Counter:
        data_dir = write_sources(
            tmp_path / f"{day}{name}", raw_suppliers=[{"supplier_name": name}]
        )
        log_df = log_changes(
            Shop(
                spark,
                data_dir,
                RunConfig(date(2025, 7, day), str(tmp_path / "warehouse")),
            )
        )
        return row_multiset(
            log_df.selectExpr(
                "table_name", "day(run_date)", "change_type", "old_value", "new_value"
            )
        )

    with stopping_before_commit("audit.inventory_change_log"), pytest.raises(Stopped):
        run_change_log(1, "Oak")
    changes = (1, "inserted", None, None), (2, "updated", "Oak", "Elm")
    expected = {
        (model, *change): 1
        for model in ("dim_suppliers", "rpt_supplier_performance")
        for change in changes
    }
    assert (
        run_change_log(2, "Elm")
        == run_change_log(2, "Ash")
        == run_change_log(1, "Yew")
        == expected
    )


def test_comparing_unchanged_rows_stays_within_shuffle_budget(
    spark, tmp_path, monkeypatch
):
    snapshots = [
        {"snapshot_id": i, "product_id": i, "quantity_on_hand": i} for i in range(2000)
    ]
    shop = Shop(spark, write_sources(tmp_path, raw_inventory_snapshots=snapshots))
    log_changes(shop)
    shuffle_bytes = []
    original_replace = StoredTable.replace

    def replace_spy(table: StoredTable, df, **options) -> None:
        shuffle_bytes.append(measure_shuffle_bytes(df))
        original_replace(table, df, **options)

    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    assert row_multiset(log_changes(shop.on(date(2025, 7, 2))), "change_type") == {
        ("inserted",): len(snapshots)
    }
    assert 0 < sum(shuffle_bytes) < 600 * len(snapshots)


def test_resumes_from_version_stored_as_text_cells_with_added_and_dropped_columns(
    spark, tmp_path
):
    shop = Shop(
        spark, write_sources(tmp_path, raw_suppliers=[{"supplier_name": "Elm"}])
    )
    previous_df = shop.read("dim_suppliers").selectExpr(
        "* EXCEPT (supplier_name, supplier_tier)",
        "'Oak' AS supplier_name",
        "7 AS retired",
    )
    cells_sql = ", ".join(
        f"struct('{col}' AS name, string({col}) AS value)"
        for col in previous_df.columns
    )
    stored_df = previous_df.selectExpr(
        "struct('dim_suppliers' AS table_name, supplier_id AS row_id) AS row_key",
        "'inserted' AS change_type",
        f"array({cells_sql}) AS cells",
        "IF(false, cells, NULL) AS old_cells",
    )
    shop.warehouse.table(AUDIT, "inventory_model_versions").replace(
        stored_df, progress="2025-06-30"
    )
    for run in (shop, shop.on(date(2025, 7, 2))):
        log_df = log_changes(run).filter("table_name = 'dim_suppliers' AND row_id = 1")
        assert row_multiset(
            log_df.selectExpr(
                "day(run_date)", "change_type", "column_name", "old_value", "new_value"
            )
        ) == {
            (30, "inserted", None, None, None): 1,
            (1, "updated", "supplier_name", "Oak", "Elm"): 1,
            (1, "updated", "supplier_tier", None, "silver"): 1,
            (1, "updated", "retired", "7", None): 1,
        }
