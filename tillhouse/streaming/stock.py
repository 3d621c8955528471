"""Stock levels from the ledger stream, with corrections and voids applied.

The job maintains an append-only journal. A transaction's latest version is appended with weight 1, or 0 if it is
a void, and the version it supersedes is reversed with weight -1. Each micro-batch's entries are then added to the
stored levels, and to the count of active transactions for each product and date.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import flag, named
from tillhouse.inventory.ledger import IS_BOOKED, ledger_versions
from tillhouse.inventory.stock import get_latest_stock_counts
from tillhouse.operators.lookups import filter_by_batch_keys
from tillhouse.operators.relations import collect_distinct_values
from tillhouse.operators.versions import deduplicate
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.warehouse import GOLD, SILVER, Warehouse
from tillhouse.streaming.batches import start_job

STOCK_JOURNAL = "stock_journal"
STOCK_DAYS = "stock_days"
STOCK_LEVELS = "stock_levels"

# The journal is partitioned by wide ID ranges, with a modulo to bound the partition count. Entries within a
# partition are sorted by ID, so a batch reads only the pages near its own IDs.
ID_BUCKET_EXPR = "pmod(transaction_id DIV 10000000, 1024) AS id_run"
VERSION_COLUMNS = (
    "transaction_id",
    "loaded_at",
    "product_id",
    "quantity",
    "transaction_date",
    "id_run",
)


def track_stock_levels(
    raw_inventory_transactions: DataFrame,
    stock_counts: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Keep each product's balance and reorder flag current in ``gold.stock_levels``."""
    journal_table = warehouse.table(SILVER, STOCK_JOURNAL)
    daily_counts_table = warehouse.table(SILVER, STOCK_DAYS)
    levels_table = warehouse.table(GOLD, STOCK_LEVELS)
    reorder_points = materialize(get_latest_stock_counts(stock_counts, "reorder_point"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_journal(journal_table, batch_df, batch_id)
        entries = journal_table.read_last_write().filter("weight <> 0")
        count_deltas = entries.groupBy("product_id", "transaction_date").agg(
            *named(standing="sum(weight)")
        )
        daily_counts_table.append(
            count_deltas.filter("standing <> 0"),
            batch_id=batch_id,
            sort_by="product_id",
        )
        _update_levels(
            levels_table, entries, daily_counts_table, reorder_points, batch_id
        )

    stream = (
        ledger_versions(raw_inventory_transactions)
        .selectExpr("*", ID_BUCKET_EXPR)
        .select(*VERSION_COLUMNS)
    )
    return start_job(stream, write_batch, warehouse, STOCK_LEVELS, every)


def _update_journal(
    journal_table: StoredTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Append each transaction's latest version if newer than the stored one, reversing any booking it supersedes."""
    existing_entries = batch_df.filter("false")
    if journal_table.exists():
        existing_entries = filter_by_batch_keys(
            journal_table.read_partitions(collect_distinct_values(batch_df, "id_run")),
            batch_df,
            "transaction_id",
        )
    new_entries = (
        _get_latest_entries(batch_df, "booking", weight=1)
        .join(
            _get_latest_entries(existing_entries, "reversal", weight=-1),
            "transaction_id",
            "left",
        )
        .filter("reversal IS NULL OR booking.loaded_at > reversal.loaded_at")
        .selectExpr(
            "inline(IF(reversal.weight = -1, array(booking, reversal), array(booking)))"
        )
    )
    journal_table.append(
        new_entries.hint("rebalance", "id_run"),
        "id_run",
        batch_id,
        sort_by="transaction_id",
    )


def _get_latest_entries(versions: DataFrame, alias: str, weight: int) -> DataFrame:
    latest_versions = deduplicate(
        versions.select(*VERSION_COLUMNS), ["transaction_id"], ["loaded_at"]
    )
    entry_expr = (
        f"struct({', '.join(VERSION_COLUMNS)}, IF({IS_BOOKED}, {weight}, 0) AS weight)"
    )
    return latest_versions.selectExpr("transaction_id", f"{entry_expr} AS {alias}")


def _update_levels(
    levels_table: StoredTable,
    entries: DataFrame,
    daily_counts_table: StoredTable,
    reorder_points: DataFrame,
    batch_id: int,
) -> None:
    """Apply one batch's journal entries to the stored levels.

    A maximum date cannot be updated incrementally after a reversal. For the few products with a reversal on their
    latest date, it is recomputed from the daily counts of active transactions.
    """
    totals = _add_entries_to_levels(levels_table, entries).cache()
    try:
        affected_counts = filter_by_batch_keys(
            daily_counts_table.read(),
            totals.filter("latest_reversed = latest_entered"),
            "product_id",
        )
        updated_levels = (
            totals.join(
                _get_latest_unreversed_dates(affected_counts), "product_id", "left"
            )
            .join(reorder_points, "product_id", "left")
            .selectExpr(
                "product_id",
                "stock_balance",
                "transaction_count",
                "coalesce(latest_standing, latest_entered) AS last_transaction_date",
                "reorder_point",
                f"{flag('stock_balance < reorder_point')} AS needs_reorder",
            )
        )
        levels_table.replace(updated_levels, batch_id=batch_id)
    finally:
        totals.unpersist()


def _add_entries_to_levels(levels_table: StoredTable, entries: DataFrame) -> DataFrame:
    """Return the stored levels with the entries applied, for products that still have an active transaction."""
    changes = entries.selectExpr(
        "product_id",
        "weight * quantity AS stock_balance",
        "weight AS transaction_count",
        "transaction_date AS last_transaction_date",
    )
    if levels_table.exists():
        changes = changes.unionByName(levels_table.read().select(changes.columns))
    totals = changes.groupBy("product_id").agg(
        *named(
            latest_entered="max(last_transaction_date)",
            latest_reversed="max(last_transaction_date) FILTER (WHERE transaction_count < 0)",
            stock_balance="sum(stock_balance)",
            transaction_count="sum(transaction_count)",
        )
    )
    return totals.filter("transaction_count > 0")


def _get_latest_unreversed_dates(daily_counts: DataFrame) -> DataFrame:
    """Return each product's latest date with at least one unreversed transaction."""
    return (
        daily_counts.groupBy("product_id", "transaction_date")
        .agg(*named(standing="sum(standing)"))
        .filter("standing > 0")
        .groupBy("product_id")
        .agg(*named(latest_standing="max(transaction_date)"))
    )
