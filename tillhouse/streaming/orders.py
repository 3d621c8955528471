"""Streaming jobs on order headers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import money_sum, named
from tillhouse.operators.lookups import build_range_predicate, filter_by_batch_keys
from tillhouse.operators.relations import collect_distinct_values
from tillhouse.quality.rejects import get_rejected_rows
from tillhouse.sales.staging import ORDER_RULES, stg_orders
from tillhouse.sources.warehouse import GOLD, QUARANTINE, SILVER, Warehouse
from tillhouse.streaming.batches import start_job

STREAMED_ORDERS = "streamed_orders"
DAILY_SALES = "daily_sales"


def ingest_orders(
    raw_orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each distinct cleaned order to ``silver.streamed_orders``, and invalid rows to the quarantine.

    A copy has the date and id of its original, so a batch reads only the stored rows near its own dates and ids.
    """
    orders = warehouse.table(SILVER, STREAMED_ORDERS)
    quarantine = warehouse.table(QUARANTINE, STREAMED_ORDERS)
    partition_col = "order_year_month"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(get_rejected_rows(batch, ORDER_RULES), batch_id=batch_id)
        cleaned = stg_orders(batch)
        # Deduplicate within the batch first, so that a burst of duplicates never reaches the anti-join.
        new_orders = cleaned.distinct()
        if orders.exists():
            date_filter = build_range_predicate(
                cleaned,
                "unix_date(order_date)",
                "order_date",
                "date_from_unix_date({})",
            )
            existing_orders = orders.read_partitions(
                collect_distinct_values(cleaned, partition_col)
            ).filter(date_filter)
            new_orders = new_orders.subtract(
                filter_by_batch_keys(existing_orders, cleaned, "order_id")
            )
        orders.append(
            new_orders.hint("rebalance", partition_col),
            partition_col,
            batch_id,
            sort_by="order_id",
        )

    return start_job(raw_orders, write_batch, warehouse, STREAMED_ORDERS, every)


def track_daily_sales(
    raw_orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep ``gold.daily_sales`` current. The state is one row per order date, however late a row arrives."""
    table = warehouse.table(GOLD, DAILY_SALES)
    daily_totals = (
        stg_orders(raw_orders)
        .groupBy("order_date")
        .agg(
            *named(
                order_rows="count(*)",
                cancelled_rows="count_if(is_cancelled)",
                late_rows="count_if(CAST(created_at AS DATE) > order_date)",
                total_revenue=money_sum("total_amount"),
                completed_revenue=money_sum("IF(is_completed, total_amount, 0)"),
            )
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Rewrite replayed batches rather than skipping them: Spark commits state only when the batch is consumed.
        table.replace(batch.repartition(1))

    return start_job(
        daily_totals, write_batch, warehouse, DAILY_SALES, every, output_mode="complete"
    )
