"""Incremental loading and change detection for stock movements.

``upsert_movements`` loads only movements dated after the high-water mark (the latest stored transaction date),
so it misses late-arriving rows, corrections that keep an old date, and voids. A lookback window picks up recent
late arrivals and corrections. ``merge_movement_fact`` uses load time instead and captures all changes.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import classify, literal
from tillhouse.inventory.ledger import (
    LEDGER_MEASURES,
    LEDGER_ORDER,
    MOVEMENT_COLUMNS,
    MOVEMENT_VALUE,
    RECENCY_RANK,
    detailed_movements,
    fct_inventory_movements,
    stock_movements,
)
from tillhouse.operators.timeline import along_timeline
from tillhouse.operators.versions import compare_versions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.upsert import KeyedTable

REFRESH_STATE = classify(
    {
        "missing": "change_type = 'inserted'",
        "extra": "change_type = 'deleted'",
        "stale": "change_type = 'updated'",
    },
    otherwise="current",
)


def get_high_water_mark(stored: DataFrame) -> date | None:
    """Return the latest stored transaction date, or None if there are no movements."""
    return stored.selectExpr("max(transaction_date)").first()[0]


def filter_loaded_before(
    raw_inventory_transactions: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the raw ledger rows loaded before ``cutoff_date``."""
    return raw_inventory_transactions.filter(f"loaded_at < {literal(cutoff_date)}")


def upsert_movements(
    target: KeyedTable,
    raw_inventory_transactions: DataFrame,
    run_number: int,
    lookback_days: int = 0,
    full_refresh: bool = False,
) -> None:
    """Upsert movements dated after the high-water mark minus ``lookback_days``.

    An empty target or a full refresh loads all movements. Written rows record the run number in ``last_run``.
    """
    last_run_expr = f"{run_number} AS last_run"
    high_water_mark = (
        get_high_water_mark(target.read())
        if target.exists() and not full_refresh
        else None
    )
    if high_water_mark is None:
        target.replace(
            stock_movements(raw_inventory_transactions).selectExpr("*", last_run_expr)
        )
        return

    is_recent = (
        f"transaction_date > {literal(high_water_mark - timedelta(lookback_days))}"
    )
    # Only a later load can supersede a recent version, so skip reading and cleaning earlier loads.
    min_loaded_at = (
        raw_inventory_transactions.filter(is_recent)
        .selectExpr("min(loaded_at)")
        .first()[0]
    )
    if min_loaded_at is None:
        # A previous run may have been interrupted after writing its rows but before registering the table.
        target.table.register()
    else:
        recent_loads = raw_inventory_transactions.filter(
            f"loaded_at >= {literal(min_loaded_at)}"
        )
        target.upsert(
            stock_movements(recent_loads)
            .filter(is_recent)
            .selectExpr("*", last_run_expr)
        )


def replay_loads(
    target: KeyedTable,
    raw_inventory_transactions: DataFrame,
    run_dates: Iterable[date],
    lookback_days: int = 0,
) -> None:
    """Rebuild the target by replaying a run as of the start of each run date, then a final run on all data."""
    ledgers = [
        filter_loaded_before(raw_inventory_transactions, run_date)
        for run_date in sorted(run_dates)
    ]
    for run_number, ledger in enumerate(
        [*ledgers, raw_inventory_transactions], start=1
    ):
        upsert_movements(
            target, ledger, run_number, lookback_days, full_refresh=run_number == 1
        )


def with_value_and_recency(stored: DataFrame) -> DataFrame:
    """Add value and recency rank to stored movements. The rank is not persisted because every upsert changes it."""
    with_value = stored.selectExpr(
        "transaction_id",
        *MOVEMENT_COLUMNS,
        f"{MOVEMENT_VALUE} AS inventory_value_change",
        "last_run",
    )
    return along_timeline(with_value, **LEDGER_ORDER, measures=RECENCY_RANK)


def merge_movement_fact(
    stored: DataFrame,
    new_loads: DataFrame,
    current_products: DataFrame,
    stg_product_suppliers: DataFrame,
    stg_suppliers: DataFrame,
) -> DataFrame:
    """Merge newly loaded ledger rows with the stored fact rows, giving the same result as a full refresh.

    Only the new rows are cleaned. They update, insert or void transactions regardless of transaction date. Balances,
    ranks, and product and supplier attributes are then recomputed, since they can change on any row.
    """
    incoming = materialize(detailed_movements(new_loads).drop("reference_id", "notes"))
    stored = stored.withColumnRenamed(
        "inventory_value_change", "transaction_value"
    ).select(incoming.columns)
    unchanged = stored.join(
        new_loads.select("transaction_id").distinct(), "transaction_id", "left_anti"
    )
    timeline = along_timeline(
        unchanged.unionByName(incoming),
        **LEDGER_ORDER,
        measures=LEDGER_MEASURES,
        sized_by=stored.unionByName(incoming),
    )
    return fct_inventory_movements(
        timeline, current_products, stg_product_suppliers, stg_suppliers
    )


def diff_against_full_refresh(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return the stored values for each transaction in either input, labeled missing, extra, stale or current."""
    return compare_versions(
        stored, refreshed, "transaction_id", MOVEMENT_COLUMNS
    ).select(
        "transaction_id",
        *(f"old.{column}" for column in [*MOVEMENT_COLUMNS, "last_run"]),
        expr(f"{REFRESH_STATE} AS refresh_state"),
    )


def inventory_audit_trail(
    raw_inventory_transactions: DataFrame, since: date
) -> DataFrame:
    """Return the movements inserted, updated or deleted by loads on or after ``since``."""
    old_movements = stock_movements(
        filter_loaded_before(raw_inventory_transactions, since)
    )
    new_movements = stock_movements(raw_inventory_transactions)
    return (
        compare_versions(
            old_movements, new_movements, "transaction_id", MOVEMENT_COLUMNS
        )
        .filter("change_type <> 'unchanged'")
        .selectExpr(
            "transaction_id",
            "change_type",
            "changed_columns",
            "old.quantity AS old_quantity",
            "new.quantity AS new_quantity",
            "old.transaction_date AS old_date",
            "new.transaction_date AS new_date",
        )
    )
