"""Streaming jobs match their batch results despite out-of-order input and mid-run restarts."""

from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.helpers import (
    row_multiset,
    with_read_counter,
    create_df,
    source,
    stopping_before_commit,
)
from tillhouse.functions import named
from tillhouse.inventory.stock import get_latest_stock_counts
from tillhouse.operators.lookups import (
    build_range_predicate,
    reduce_to_key_bounds,
    filter_by_batch_keys,
)
from tillhouse.plans.shop import Shop
from tillhouse.quality.rejects import get_rejected_rows
from tillhouse.sales.staging import ORDER_RULES
from tillhouse.sources.parquet import source_path, stream_source
from tillhouse.sources.stored_table import ROWS_PER_SORTED_PAGE
from tillhouse.sources.warehouse import SILVER
from tillhouse.streaming.order_lines import match_order_lines
from tillhouse.streaming.orders import ingest_orders, track_daily_sales
from tillhouse.streaming.stock import track_stock_levels

NUM_BATCHES = 3


@pytest.fixture
def shop(spark, awkward_dir) -> Shop:
    return Shop(spark, awkward_dir)


@pytest.fixture
def shuffled_stream(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a factory that streams a source in shuffled micro-batches. The last batch triggers compaction."""
    monkeypatch.setattr(
        "tillhouse.sources.stored_table.APPENDS_PER_FOLD", NUM_BATCHES - 1
    )

    def create_stream(name: str):
        table = pq.read_table(source_path(awkward_dir, name))
        indices = Random(name).sample(range(len(table)), len(table))
        source_dir = Path(source_path(tmp_path, name))
        source_dir.mkdir()
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                table.take(indices[batch_id::NUM_BATCHES]),
                source_dir / f"{batch_id}.parquet",
            )
        return stream_source(spark, str(tmp_path), name, files_per_batch=1)

    return create_stream


def run_with_restart(start_query: Callable[[], StreamingQuery], table: str) -> None:
    """Fail a query in its second micro-batch, just before it commits to the table, then restart it."""
    with stopping_before_commit(table, after=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def replay_last_batch(
    start_query: Callable[[], StreamingQuery], tmp_path: Path
) -> None:
    """Restart a query as if it had failed after writing its last batch but before the checkpoint commit."""
    commit_files = list(
        tmp_path.glob(f"warehouse/progress/*/commits/*{NUM_BATCHES - 1}*")
    )
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    query = start_query()
    query.awaitTermination()
    assert query.recentProgress[0].batchId == NUM_BATCHES - 1


def test_ingest_deduplicates_orders_and_quarantines_invalid_rows(
    spark, shop, shuffled_stream, warehouse, tmp_path
):
    stream = shuffled_stream("raw_orders")
    run_with_restart(lambda: ingest_orders(stream, warehouse), "silver.streamed_orders")
    replay_last_batch(lambda: ingest_orders(stream, warehouse), tmp_path)

    cleaned = shop.read("stg_orders")
    rejected = get_rejected_rows(shop.read("raw_orders"), ORDER_RULES)
    assert (
        row_multiset(spark.table("silver.streamed_orders"), *cleaned.columns)
        == row_multiset(cleaned.distinct())
        != row_multiset(cleaned)
    )
    assert row_multiset(
        spark.table("quarantine.streamed_orders"), *rejected.columns
    ) == row_multiset(rejected)


def test_daily_sales_count_each_row_exactly_once(
    spark, shop, shuffled_stream, warehouse, tmp_path
):
    stream = shuffled_stream("raw_orders")
    run_with_restart(lambda: track_daily_sales(stream, warehouse), "gold.daily_sales")
    replay_last_batch(lambda: track_daily_sales(stream, warehouse), tmp_path)

    expected = (
        shop.read("stg_orders")
        .groupBy("order_date")
        .agg(*named(order_rows="count(*)", total_revenue="sum(total_amount)"))
    )
    assert row_multiset(
        spark.table("gold.daily_sales"), *expected.columns
    ) == row_multiset(expected)


def test_lines_join_to_orders_regardless_of_arrival_order(
    spark, shop, shuffled_stream, warehouse, tmp_path
):
    inputs = (
        shuffled_stream("raw_order_items"),
        shuffled_stream("raw_orders"),
        shop.read("current_products"),
    )
    run_with_restart(
        lambda: match_order_lines(*inputs, warehouse), "gold.streamed_order_lines"
    )
    replay_last_batch(lambda: match_order_lines(*inputs, warehouse), tmp_path)

    expected = (
        shop.read("stg_order_items")
        .join(
            shop.read("stg_orders").withColumnRenamed("created_at", "ordered_at"),
            "order_id",
        )
        .filter("created_at BETWEEN ordered_at AND ordered_at + INTERVAL 7 DAYS")
        .join(shop.read("current_products"), "product_id")
    )
    columns = [
        "order_item_id",
        "order_id",
        "customer_id",
        "product_category",
        "line_total_after_discount",
    ]
    assert expected.count() > 10
    assert row_multiset(
        spark.table("gold.streamed_order_lines"), *columns
    ) == row_multiset(expected, *columns)


def test_stock_levels_reflect_corrections_and_voids(
    spark, shop, shuffled_stream, warehouse, tmp_path
):
    inputs = shuffled_stream("raw_inventory_transactions"), shop.read("stock_counts")
    run_with_restart(
        lambda: track_stock_levels(*inputs, warehouse), "gold.stock_levels"
    )
    replay_last_batch(lambda: track_stock_levels(*inputs, warehouse), tmp_path)

    expected = (
        shop.read("stock_movements")
        .groupBy("product_id")
        .agg(
            *named(
                balance="sum(quantity)",
                movements="count(*)",
                latest="max(transaction_date)",
            )
        )
        .join(
            get_latest_stock_counts(shop.read("stock_counts"), "reorder_point").drop(
                "snapshot_date"
            ),
            "product_id",
            "left",
        )
        .selectExpr("*", "(balance < reorder_point) IS TRUE AS needs_reorder")
    )
    assert row_multiset(spark.table("gold.stock_levels")) == row_multiset(expected)


def test_stock_levels_update_after_each_batch(spark, shop, warehouse, tmp_path):
    def process_batch(*transactions: dict) -> dict:
        name = "raw_inventory_transactions"
        source(spark, name, *transactions).write.mode("append").parquet(
            source_path(tmp_path, name)
        )
        stream = stream_source(spark, str(tmp_path), name)
        track_stock_levels(
            stream, shop.read("stock_counts"), warehouse
        ).awaitTermination()
        levels = spark.table("gold.stock_levels").collect()
        return {
            level.product_id: (level.stock_balance, str(level.last_transaction_date))
            for level in levels
        }

    original = {"transaction_id": 2, "quantity": 7, "transaction_date": "2025-03-09"}
    assert process_batch({}, original) == {1: (8, "2025-03-09")}
    corrected = original | {"product_id": 2, "loaded_at": "2025-04-01"}
    assert process_batch(corrected) == {1: (1, "2025-03-01"), 2: (7, "2025-03-09")}
    assert process_batch({"quantity": None, "loaded_at": "2025-04-02"}, original) == {
        2: (7, "2025-03-09")
    }


def create_source_stream(spark, data_dir: Path, name: str, *rows: dict):
    source(spark, name, *rows).write.parquet(source_path(data_dir, name))
    return stream_source(spark, str(data_dir), name)


def test_daily_sales_match_hand_computed_values(spark, warehouse, tmp_path):
    orders = (
        {},
        {"order_status": "cancelled", "total_amount": 7},
        {"created_at": "2025-06-21", "total_amount": 1},
    )
    track_daily_sales(
        create_source_stream(spark, tmp_path, "raw_orders", *orders), warehouse
    ).awaitTermination()
    measures = (
        "order_rows",
        "cancelled_rows",
        "late_rows",
        "total_revenue",
        "completed_revenue",
    )
    assert row_multiset(spark.table("gold.daily_sales"), *measures) == {
        (3, 1, 1, 18, 11): 1
    }


def test_streamed_profit_matches_hand_computed_value(
    spark, one_row_dir, warehouse, tmp_path
):
    line = {
        "quantity": 3,
        "line_total": 30,
        "discount_applied": 5,
        "created_at": "2025-06-27",
    }
    lines = create_source_stream(
        spark,
        tmp_path,
        "raw_order_items",
        line,
        line | {"created_at": "2025-06-27 00:00:01"},
    )
    headers = create_source_stream(spark, tmp_path, "raw_orders", {})
    products = Shop(spark, one_row_dir).read("current_products")
    match_order_lines(lines, headers, products, warehouse).awaitTermination()
    assert row_multiset(
        spark.table("gold.streamed_order_lines"), "estimated_profit"
    ) == {(30 - 5 - 3 * 4,): 1}


def test_inputs_are_read_once_and_duplicates_fan_out_across_batches(
    spark, one_row_dir, warehouse, tmp_path
):
    names = ("raw_order_items", "raw_orders")
    products = Shop(spark, one_row_dir).read("current_products")

    def process_batch(lines: list[dict], headers: list[dict]) -> dict:
        for name, rows in zip(names, (lines, headers)):
            source(spark, name, *rows).write.mode("append").parquet(
                source_path(tmp_path, name)
            )
        streams, read_counters = zip(
            *(
                with_read_counter(stream_source(spark, str(tmp_path), name))
                for name in names
            )
        )
        match_order_lines(*streams, products, warehouse).awaitTermination()
        assert [counter.value for counter in read_counters] == [
            len(lines),
            len(headers),
        ]
        return row_multiset(spark.table("gold.streamed_order_lines"), "order_item_id")

    early_line = {"order_item_id": 2, "order_id": 99, "created_at": "2025-07-03"}
    assert process_batch(
        [{}, early_line, {"order_id": None}, {"created_at": None}], [{}]
    ) == {(1,): 1}
    assert process_batch([{"order_item_id": None}], [{"customer_id": None}]) == {
        (1,): 1
    }
    assert process_batch([{}], [{}, {"order_id": 99, "created_at": "2025-06-26"}]) == {
        (1,): 4,
        (2,): 1,
    }


def test_order_arrivals_support_page_skipping_by_record_type(
    spark, one_row_dir, warehouse, tmp_path
):
    orders = [{"order_id": order_id} for order_id in range(5 * ROWS_PER_SORTED_PAGE)]
    streams = (
        create_source_stream(spark, tmp_path, name, *orders)
        for name in ("raw_order_items", "raw_orders")
    )
    match_order_lines(
        *streams, Shop(spark, one_row_dir).read("current_products"), warehouse
    ).awaitTermination()
    for column in ("order_item_id", "customer_id"):
        filtered_df = (
            warehouse.table(SILVER, "order_arrivals")
            .read()
            .filter(f"{column} IS NOT NULL")
        )
        assert len(filtered_df.collect()) == len(orders)
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            scan.metrics().apply("numOutputRows").value()
            <= len(orders) + ROWS_PER_SORTED_PAGE
        )


@pytest.mark.parametrize(
    "key",
    ["id DIV 3", "xxhash64(id)", "IF(id % 2 = 0, NULL, -id * id)", "bigint(NULL)"],
)
def test_reduce_to_key_bounds_preserves_range_predicates(spark, key):
    df = (
        spark.range(9000)
        .filter("id % 1000 < 700")
        .selectExpr(f"{key} AS id", "2 * (id DIV 100) AS day")
    )
    bounds_df = reduce_to_key_bounds(df, "id", "day")
    for column in df.columns:
        assert build_range_predicate(
            bounds_df, column, column
        ) == build_range_predicate(df, column, column)


def test_lookup_scan_stays_bounded_as_history_grows(spark, warehouse):
    history = warehouse.table(SILVER, "history")
    scan_row_counts = set()
    for batch_id in range(26):
        history.append(
            spark.range(5000 * batch_id, 5000 * (batch_id + 1), numPartitions=1),
            batch_id=batch_id,
            sort_by="id",
        )
        lookup_keys = create_df(spark, id=[3, 5000 * batch_id + 4500])
        actual = history.read().filter(build_range_predicate(lookup_keys, "id", "id"))
        assert sorted(actual.collect()) == lookup_keys.collect()
        scan = actual._jdf.queryExecution().executedPlan().collectLeaves().head()
        scan_row_counts.add(scan.metrics().apply("numOutputRows").value())
        assert len({Path(file).parent for file in actual.inputFiles()}) <= 10
    assert max(scan_row_counts) <= 2 * ROWS_PER_SORTED_PAGE


@pytest.mark.parametrize(
    "key",
    [
        "id",
        "xxhash64(id)",
        "IF(id % 2 = 0, NULL, -id * id)",
        "id + (-9223372036854775808)",
    ],
)
def test_filter_by_batch_keys_matches_all_non_null_keys(spark, key):
    stored_df, batch_df = (
        spark.range(0, 90_000, step).selectExpr(f"{key} AS id") for step in (1, 7)
    )
    assert row_multiset(
        filter_by_batch_keys(stored_df, batch_df, "id")
    ) == row_multiset(batch_df.dropna())
