"""Customer master table: one row per customer, kept current by upserting exports."""

from pyspark.sql import DataFrame

from tillhouse.customers.exports import EXPORT_COLUMNS, iter_pending_batches
from tillhouse.operators.versions import deduplicate
from tillhouse.sources.upsert import KeyedTable


def initialize_customer_master(master: KeyedTable, raw_customers: DataFrame) -> None:
    """Seed the master table with each customer's latest raw record, unless the table already exists."""
    if master.exists():
        # A previous run may have been interrupted between writing the data and registering the table.
        master.table.register()
    else:
        latest_df = deduplicate(
            raw_customers.filter("customer_id IS NOT NULL"),
            ["customer_id"],
            ["updated_at"],
        )
        master.replace(latest_df.drop("version_count"))


def upsert_exports(
    master: KeyedTable, exports_df: DataFrame, progress: list[int] | None = None
) -> None:
    """Upsert accepted export lines into the master table, keeping the latest version of each customer.

    Ties are broken by the later file and line, and exported rows take precedence over seeded rows. This is a total
    order, so upserts are idempotent and order-independent.
    """
    incoming_df = exports_df.filter("customer_id IS NOT NULL").selectExpr(
        *EXPORT_COLUMNS,
        "file_name AS source_file",
        "line_no AS source_line",
        "false AS is_stored",
    )
    existing_df = master.read_keys(incoming_df)
    versions_df = incoming_df.unionByName(
        existing_df.selectExpr("*", "true AS is_stored"), allowMissingColumns=True
    )
    latest_df = deduplicate(
        versions_df,
        ["customer_id"],
        ["updated_at", "source_file", "source_line", "is_stored"],
    )
    master.upsert(
        latest_df.filter("NOT is_stored").drop("is_stored", "version_count"), progress
    )


def upsert_new_exports(master: KeyedTable, accepted_df: DataFrame) -> None:
    """Upsert unprocessed export lines, in one batch per load and landing month."""
    for progress, batch_df in iter_pending_batches(accepted_df, master.progress()):
        upsert_exports(master, batch_df, progress)


def read_customer_master(master: KeyedTable) -> DataFrame:
    """Return each customer's latest version and source file, with the same schema before and after any upsert."""
    df = master.read()
    optional_columns = {"loyalty_points": "BIGINT", "source_file": "STRING"}
    null_columns = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in optional_columns.items()
        if name not in df.columns
    ]
    return df.selectExpr("*", *null_columns).select(*EXPORT_COLUMNS, "source_file")
