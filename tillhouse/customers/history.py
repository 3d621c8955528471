"""SCD Type 2 customer history: one row per date range in which the tracked attributes were unchanged.

A late-arriving version can turn a subsequent no-op version into a real change. Each customer's latest version per day
is therefore kept in ``silver.customer_versions``, and each batch rebuilds the history of the customers it contains.
"""

from pyspark.sql import DataFrame

from tillhouse.customers.exports import iter_pending_batches
from tillhouse.customers.staging import CLEANED_CHANNEL, CLEANED_CONTACT
from tillhouse.functions.dates import OPEN_END_DATE
from tillhouse.operators.versions import deduplicate
from tillhouse.sources.upsert import KeyedTable
from tillhouse.sources.warehouse import GOLD, SILVER, Warehouse

TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone_clean",
    "acquisition_channel",
    "loyalty_points",
)
VERSION_KEY = ("customer_id", "valid_from")


def update_customer_history(
    warehouse: Warehouse, raw_customers: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    """Merge new accepted export lines into the history, initializing it from ``raw_customers`` on the first run.

    Versions are ordered as in the customer master, so the result is independent of file order and retries are safe.
    """
    versions_table = KeyedTable(
        warehouse.table(SILVER, "customer_versions"), "customer_id"
    )
    history_table = KeyedTable(
        warehouse.table(GOLD, "dim_customer_history"), "customer_id"
    )
    if history_table.exists():
        history_table.table.register()
    else:
        null_export_columns = (
            "bigint(NULL) AS loyalty_points",
            "string(NULL) AS file_name",
            "bigint(NULL) AS line_no",
        )
        initial_df = deduplicate(
            _with_valid_from(raw_customers), VERSION_KEY, ["updated_at"]
        )
        versions_table.replace(
            _clean_versions(initial_df.selectExpr("*", *null_export_columns))
        )
        history_table.replace(build_scd2_history(versions_table.read()))

    for progress, batch_df in iter_pending_batches(
        accepted_df, history_table.progress()
    ):
        incoming_df = _clean_versions(_with_valid_from(batch_df))
        combined_df = incoming_df.unionByName(versions_table.read_keys(incoming_df))
        daily_df = deduplicate(
            combined_df, VERSION_KEY, ["updated_at", "file_name", "line_no"]
        ).drop("version_count")
        versions_table.upsert(daily_df)
        history_table.upsert(build_scd2_history(daily_df), progress)
    return history_table.read()


def build_scd2_history(daily_versions_df: DataFrame) -> DataFrame:
    """Drop unchanged versions and add validity ranges. Each window partition has at most one row per day."""
    attributes = f"struct({', '.join(TRACKED_COLUMNS)})"
    window_spec = "PARTITION BY customer_id ORDER BY valid_from"
    return (
        daily_versions_df.selectExpr(
            "*",
            f"{attributes} <=> lag({attributes}) OVER ({window_spec}) AS is_unchanged",
        )
        .filter("NOT is_unchanged")
        .selectExpr("*", f"lead(valid_from) OVER ({window_spec}) AS next_from")
        .selectExpr(
            "customer_id",
            *TRACKED_COLUMNS,
            "valid_from",
            f"coalesce(date_sub(next_from, 1), {OPEN_END_DATE}) AS valid_to",
            "next_from IS NULL AS is_current",
        )
    )


def _with_valid_from(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.dropna(subset=["customer_id", "updated_at"]).selectExpr(
        "*", "date(updated_at) AS valid_from"
    )


def _clean_versions(versions_df: DataFrame) -> DataFrame:
    attributes = *CLEANED_CONTACT, CLEANED_CHANNEL, "loyalty_points"
    return versions_df.selectExpr(
        *VERSION_KEY, *attributes, "updated_at", "file_name", "line_no"
    )
