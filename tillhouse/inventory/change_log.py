"""Persistent audit log of each run's changes to the supplier, stock history and inventory report models."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions import literal
from tillhouse.operators.versions import compare_versions
from tillhouse.plans.shop import Shop
from tillhouse.session import run_concurrently
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.warehouse import AUDIT

# Models whose changes are logged, mapped to their key columns.
TRACKED_MODELS = {
    "stg_product_suppliers": "product_supplier_id",
    "dim_suppliers": "supplier_id",
    "dim_inventory_history": "snapshot_id",
    "rpt_inventory_health": "product_id",
    "rpt_supplier_performance": "supplier_id",
    "rpt_inventory_anomalies": "transaction_id",
}

# For each source, the column that records when a row became available.
AS_OF_COLUMNS = {
    "raw_inventory_transactions": "loaded_at",
    "raw_inventory_snapshots": "snapshot_date",
    "raw_product_suppliers": "effective_date",
    "raw_orders": "created_at",
    "raw_order_items": "created_at",
}


def apply_as_of_filter(shop: Shop) -> Shop:
    """Apply a point-in-time filter to the sources, keeping undated rows and rows dated before the run date."""
    for name, column in AS_OF_COLUMNS.items():
        shop.substitute(
            name,
            shop.read(name).filter(
                f"{column} IS NULL OR {column} < {literal(shop.run.as_of)}"
            ),
        )
    return shop


def log_changes(shop: Shop) -> DataFrame:
    """Add what has changed since the last run to ``audit.inventory_change_log``, and return the whole log.

    A run first stores the models' rows, with the old values of those that changed, and then copies the changes to the
    log. If it stops in between, the next run completes that step first. A date that is not after the last adds nothing.
    """
    versions_table = shop.warehouse.table(AUDIT, "inventory_model_versions")
    log_table = shop.warehouse.table(AUDIT, "inventory_change_log")
    run_date = shop.run.as_of.isoformat()
    if versions_table.exists():
        _append_changes(versions_table, log_table)
    if run_date > (versions_table.progress() or ""):
        _compute_shared_inputs(shop)
        snapshot_df = (
            _read_versions(versions_table) if versions_table.exists() else None
        )
        model_dfs = run_concurrently(
            shop.spark,
            lambda name: _build_next_version(shop, snapshot_df, name),
            TRACKED_MODELS,
        )
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), model_dfs
        )
        versions_table.replace(combined_df, progress=run_date)
        _append_changes(versions_table, log_table)
    return log_table.read()


def _compute_shared_inputs(shop: Shop) -> None:
    shop.compute_once("current_products")
    shop.compute_once("stg_product_suppliers")
    shop.compute_once("dim_suppliers")
    # A run that resumes from the warehouse reads the two stored ledger reports instead of recomputing them.
    if shop.data_dir:
        shop.compute_once("ledger_timeline")


def _build_next_version(
    shop: Shop, snapshot_df: DataFrame | None, model_name: str
) -> DataFrame:
    """Return a model's rows in a struct column named after it, with each row's ``changes`` since the last snapshot.

    Values are compared and stored in their native types, which are much more compact than strings. Only changed
    values are stored as strings. Double columns are excluded because their last digits are nondeterministic.
    """
    key = TRACKED_MODELS[model_name]
    model_df = shop.read(model_name)
    new_df = model_df.select(
        [column for column, dtype in model_df.dtypes if dtype != "double"]
    )
    old_df = new_df.limit(0)
    if snapshot_df is not None and model_name in snapshot_df.columns:
        old_df = snapshot_df.filter(
            f"table_name = '{model_name}' AND change_type <> 'deleted'"
        ).select(f"{model_name}.*")
    columns = [
        column
        for column in dict.fromkeys(new_df.columns + old_df.columns)
        if column != key
    ]
    # Handle schema evolution by comparing added, dropped and retyped columns as strings.
    matching_dtypes = dict(set(old_df.dtypes) & set(new_df.dtypes))
    compare_columns = {
        column: column if column in matching_dtypes else f"_text_{column}"
        for column in columns
    }

    def prepare_for_diff(df: DataFrame) -> DataFrame:
        string_casts = (
            f"string({column if column in df.columns else 'NULL'}) AS {compare_columns[column]}"
            for column in columns
            if column not in matching_dtypes
        )
        return df.selectExpr(
            f"struct(bigint({key}) AS row_id) AS row_key",
            f"* EXCEPT ({key})",
            *string_casts,
        )

    struct_fields = ", ".join(
        f"row_key.row_id AS {key}" if column == key else f"new.{column}"
        for column in new_df.columns
    )
    value_pairs = ", ".join(
        f"struct('{column}' AS column_name, string(old.{alias}) AS old_value, string(new.{alias}) AS new_value)"
        for column, alias in compare_columns.items()
    )
    return compare_versions(
        prepare_for_diff(old_df),
        prepare_for_diff(new_df),
        "row_key",
        list(compare_columns.values()),
    ).selectExpr(
        f"'{model_name}' AS table_name",
        "row_key.row_id",
        "change_type",
        f"IF(change_type = 'updated', {_filter_changed_pairs(f'array({value_pairs})')}, NULL) AS changes",
        f"IF(change_type = 'deleted', NULL, struct({struct_fields})) AS {model_name}",
    )


def _filter_changed_pairs(value_pairs: str) -> str:
    return f"filter({value_pairs}, pair -> NOT pair.old_value <=> pair.new_value)"


def _read_versions(versions_table: StoredTable) -> DataFrame:
    """Read the last snapshot in the ``_build_next_version`` schema, converting legacy name/string ``cells`` if present."""
    snapshot_df = versions_table.read()
    if "cells" not in snapshot_df.columns:
        return snapshot_df
    value_pairs = """map_values(map_zip_with(
        map_from_entries(old_cells), map_from_entries(cells),
        (name, old, new) -> struct(name AS column_name, old AS old_value, new AS new_value)
    ))"""
    model_schemas = (
        snapshot_df.filter("cells IS NOT NULL")
        .select("row_key.table_name", "cells.name")
        .distinct()
        .collect()
    )
    model_structs = (
        f"struct({', '.join(f'get(cells, {i}).value AS {column}' for i, column in enumerate(columns))}) AS {name}"
        for name, columns in model_schemas
    )
    return snapshot_df.selectExpr(
        "row_key.*",
        "change_type",
        f"{_filter_changed_pairs(value_pairs)} AS changes",
        *model_structs,
    )


def _append_changes(versions_table: StoredTable, log_table: StoredTable) -> None:
    """Append the last snapshot's changes unless already logged. Each inserted or deleted row is a single entry."""
    run_date = date.fromisoformat(versions_table.progress())
    changed_df = _read_versions(versions_table).filter("change_type <> 'unchanged'")
    entries_df = changed_df.selectExpr(
        f"{literal(run_date)} AS run_date",
        "table_name",
        "row_id",
        "change_type",
        "inline_outer(changes)",
    )
    log_table.append(entries_df, batch_id=run_date.toordinal())
