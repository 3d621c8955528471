"""Stream-stream join of order lines and order headers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import month_number
from tillhouse.operators.joins import skew_join
from tillhouse.operators.lookups import build_range_predicate, reduce_to_key_bounds
from tillhouse.operators.relations import collect_distinct_values
from tillhouse.sales.facts import LINE_PROFIT
from tillhouse.sales.staging import stg_order_items, stg_orders
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import GOLD, SILVER, Warehouse
from tillhouse.streaming.batches import start_job

ORDER_ARRIVALS = "order_arrivals"
STREAMED_ORDER_LINES = "streamed_order_lines"

LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "quantity",
    "line_total_after_discount",
)
HEADER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status")
# Sort lines before headers so that a scan for one record type skips the other's Parquet pages.
ARRIVAL_SORT_KEYS = ("order_item_id IS NULL", "order_id")


def match_order_lines(
    raw_order_items: DataFrame,
    raw_orders: DataFrame,
    current_products: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within_days: int = 7,
) -> StreamingQuery:
    """Append to ``gold.streamed_order_lines`` each line created within some days after its order, priced.

    Either side may arrive first, by any delay. Both are logged in ``silver.order_arrivals`` by month of
    creation, and a batch looks for partners only on the days that the time limit allows and near its own order
    ids. A pair is written by the batch that brings its second half.

    A batch is read and cleaned once, for the log, and is matched from there.
    """
    arrivals = warehouse.table(SILVER, ORDER_ARRIVALS)
    fact_table = warehouse.table(GOLD, STREAMED_ORDER_LINES)
    products = materialize(
        current_products.select("product_id", "product_category", "cost")
    )
    join_window = f"INTERVAL {within_days} DAYS"
    first_day = f"created_day - {within_days}"
    last_day = f"created_day + {within_days}"
    first_month, last_month = (
        month_number(f"date_from_unix_date({day})") for day in (first_day, last_day)
    )
    window_months = f"explode(sequence({first_month}, {last_month}))"
    window_days = f"explode(sequence({first_day}, {last_day}))"

    def read_join_candidates(new_rows: DataFrame) -> DataFrame:
        key_bounds = reduce_to_key_bounds(new_rows, "order_id", "created_day").cache()
        try:
            return (
                arrivals.read_partitions(
                    collect_distinct_values(key_bounds, window_months)
                )
                .filter(
                    build_range_predicate(
                        key_bounds.select("created_day").distinct(),
                        window_days,
                        "created_day",
                    )
                )
                .filter(build_range_predicate(key_bounds, "order_id", "order_id"))
            )
        finally:
            key_bounds.unpersist()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log_df = batch.selectExpr(
            "*",
            f"{batch_id}L AS batch_id",
            f"{month_number('created_at')} AS created_month",
        )
        arrivals.append(
            log_df.hint("rebalance", "created_month"),
            "created_month",
            batch_id,
            sort_by=ARRIVAL_SORT_KEYS,
        )

        new_rows = arrivals.read_last_write()
        # Skip the lookup for the first batch, which is often a full backlog and has no prior rows to join to.
        prior_rows = (
            read_join_candidates(new_rows).filter(f"batch_id < {batch_id}")
            if batch_id
            else new_rows.filter("false")
        )
        matched_lines = _join_lines_to_headers(
            new_rows, prior_rows.unionByName(new_rows), join_window
        ).unionByName(_join_lines_to_headers(prior_rows, new_rows, join_window))
        fact_table.append(
            _enrich_with_products(matched_lines, products), batch_id=batch_id
        )

    lines = stg_order_items(raw_order_items).select(*LINE_COLUMNS, "created_at")
    headers = stg_orders(raw_orders).select(*HEADER_COLUMNS, "created_at")
    combined_stream = lines.unionByName(headers, allowMissingColumns=True).filter(
        "created_at IS NOT NULL"
    )
    combined_stream = combined_stream.selectExpr(
        "*", "unix_date(date(created_at)) AS created_day"
    )
    return start_job(
        combined_stream, write_batch, warehouse, STREAMED_ORDER_LINES, every
    )


def _join_lines_to_headers(
    line_source: DataFrame, header_source: DataFrame, join_window: str
) -> DataFrame:
    """Join the lines in ``line_source`` to the headers in ``header_source`` by order id, within ``join_window``."""
    lines = line_source.filter("order_item_id IS NOT NULL").select(
        *LINE_COLUMNS, "created_at"
    )
    headers = header_source.filter("customer_id IS NOT NULL").selectExpr(
        *HEADER_COLUMNS, "created_at AS ordered_at"
    )
    return skew_join(
        lines,
        headers,
        "order_id",
        where=f"created_at BETWEEN ordered_at AND ordered_at + {join_window}",
    )


def _enrich_with_products(matched_lines: DataFrame, products: DataFrame) -> DataFrame:
    return skew_join(matched_lines, products, "product_id").selectExpr(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "order_status",
        "product_category",
        "quantity",
        "line_total_after_discount",
        f"{LINE_PROFIT} AS estimated_profit",
    )
