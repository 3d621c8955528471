"""Tests for incremental merges of stock movements and customer exports."""

import pytest

from tests.helpers import (
    Stopped,
    row_multiset,
    index_by_key,
    source,
    stopping_before_commit,
    stopping_before_statement,
)
from tillhouse.customers import exports, queries
from tillhouse.customers.history import update_customer_history
from tillhouse.customers.master import (
    upsert_exports,
    read_customer_master,
    initialize_customer_master,
)
from tillhouse.inventory.incremental import upsert_movements
from tillhouse.run import RunConfig
from tillhouse.sources.upsert import KeyedTable
from tillhouse.sources.warehouse import GOLD, RAW

MARCH_LOAD = [
    {"transaction_id": id, "transaction_date": "2025-03-20", "loaded_at": "2025-03-20"}
    for id in (1, 2, 3)
]
APRIL_LOAD = [
    {"loaded_at": "2025-04-05"} | change
    for change in [
        {"transaction_id": 1, "transaction_date": "2025-04-01", "quantity": 5},
        {"transaction_id": 2, "transaction_date": "2025-03-20", "quantity": 6},
        {"transaction_id": 3, "transaction_date": "2025-04-01", "quantity": None},
        {"transaction_id": 4, "transaction_date": "2025-03-06"},
        {"transaction_id": 5, "transaction_date": "2025-03-07"},
        {
            "transaction_id": 6,
            "transaction_date": "2025-04-02",
            "transaction_type": "Sale",
        },
        {"transaction_id": 7, "transaction_date": "2025-04-02"},
        {
            "transaction_id": 7,
            "transaction_date": "2025-01-02",
            "loaded_at": "2025-04-06",
        },
    ]
]


@pytest.fixture
def merge(spark, warehouse):
    """Provide a function that upserts transactions and returns the stored (quantity, last_run) by transaction ID."""
    target = KeyedTable(
        warehouse.table(GOLD, "movements"), "transaction_id", min_rows_per_range=1
    )

    def run_merge(transactions: list[dict], run_number: int, **options) -> dict:
        upsert_movements(
            target,
            source(spark, "raw_inventory_transactions", *transactions),
            run_number,
            **options,
        )
        return index_by_key(target.read(), "transaction_id", "quantity", "last_run")

    return run_merge


def test_merge_without_lookback_skips_late_rows_until_full_refresh(merge):
    assert merge([], 0) == {}
    merge(MARCH_LOAD, 1)
    expected = {1: (5, 2), 2: (1, 1), 3: (1, 1), 6: (-1, 2)}
    assert merge(MARCH_LOAD + APRIL_LOAD, 2) == expected
    assert merge(MARCH_LOAD + APRIL_LOAD, 3) == expected
    assert set(merge(MARCH_LOAD + APRIL_LOAD, 4, full_refresh=True)) == {
        1,
        2,
        4,
        5,
        6,
        7,
    }


def test_interrupted_lookback_merge_leaves_target_unchanged_and_can_be_retried(
    spark, merge
):
    merge(MARCH_LOAD, 1)
    with stopping_before_commit("gold.movements"), pytest.raises(Stopped):
        merge(MARCH_LOAD + APRIL_LOAD, 2, lookback_days=14)
    assert row_multiset(spark.table("gold.movements"), "quantity", "last_run") == {
        (1, 1): 3
    }

    expected = {1: (5, 2), 2: (6, 2), 3: (1, 1), 5: (1, 2), 6: (-1, 2)}
    assert merge(MARCH_LOAD + APRIL_LOAD, 2, lookback_days=14) == expected
    assert merge(MARCH_LOAD + APRIL_LOAD, 2, lookback_days=14) == expected


def test_merge_rerun_completes_interrupted_publish(spark, merge):
    merge(MARCH_LOAD, 1)
    with stopping_before_statement(after=2), pytest.raises(Stopped):
        merge(MARCH_LOAD + APRIL_LOAD[:1], 2)
    assert row_multiset(spark.table("gold.movements"), "last_run") == {(1,): 3}
    merge(MARCH_LOAD + APRIL_LOAD[:1], 2)
    assert row_multiset(spark.table("gold.movements"), "last_run") == {(1,): 2, (2,): 1}


def create_export_df(spark, file_name: str, *lines: str, first_line: int = 1):
    numbered_lines = enumerate(lines, first_line)
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    return source(spark, "customer_export_lines", *rows)


def test_export_lines_are_parsed_strictly(spark):
    # Synthetic CSV lines, some deliberately malformed.
    expected_by_line = {
        '"a,""b""",7,2024-02-29': ('a,"b"', None),
        ' pad ,"7",': (" pad ", None),
        '"",,': (None, None),
        '"' + 'x""' * 20_000 + '",7,': ('x"' * 20_000, None),
        'a"b,7,': (None, "bad_shape"),
        '"a"b,7,': (None, "bad_shape"),
        '"a,7,': (None, "bad_shape"),
        "a,7": (None, "bad_shape"),
        "a,x,,": (None, "bad_shape"),
        "a, 7,": (None, "bad_value"),
        "a,7.0,": (None, "bad_value"),
        f"a,{2**63},": (None, "bad_value"),
        "a,7,2023-02-29": (None, "bad_value"),
        "a,7,2023-2-1": (None, "bad_value"),
    }
    lines_df = create_export_df(
        spark, "a.csv", "first_name,customer_id,date_of_birth", *expected_by_line
    )
    parsed_df = exports.parse_exports(
        lines_df.unionByName(create_export_df(spark, "b.csv", 'x"', first_line=2))
    )
    actual = [
        (row.first_name, row.reject_reason)
        for row in parsed_df.orderBy(exports.LINE_KEY).collect()
    ]
    assert actual == [*expected_by_line.values(), (None, "no_header")]


def test_retrying_interrupted_load_creates_no_duplicates(spark, warehouse):
    old_df = create_export_df(spark, "a.csv", "customer_id", "1", "1", "oops")
    new_df = create_export_df(spark, "b.csv", "loyalty_points,customer_id", "40,2")
    with stopping_before_commit(f"quarantine.{exports.EXPORTS_TABLE}"), pytest.raises(
        Stopped
    ):
        exports.load_exports(warehouse, old_df)
    exports.load_exports(warehouse, old_df)
    accepted_df, rejected_df = exports.load_exports(
        warehouse, old_df.unionByName(new_df)
    )
    assert row_multiset(accepted_df, "customer_id", "loyalty_points") == {
        (1, None): 2,
        (2, 40): 1,
    }
    assert row_multiset(rejected_df, "line_text", "reject_reason") == {
        ("oops", "bad_value"): 1
    }


def test_file_redelivered_with_header_is_accepted(spark, warehouse):
    _, rejected_df = exports.load_exports(
        warehouse, create_export_df(spark, "a.csv", "7", first_line=2)
    )
    assert row_multiset(rejected_df, "reject_reason") == {("no_header",): 1}
    accepted_df, rejected_df = exports.load_exports(
        warehouse, create_export_df(spark, "a.csv", "customer_id", "7")
    )
    assert (
        row_multiset(accepted_df, "customer_id") == {(7,): 1} and rejected_df.isEmpty()
    )


@pytest.mark.parametrize("order", [["a.csv", "b.csv"], ["b.csv", "a.csv"]])
def test_upsert_keeps_latest_version_regardless_of_file_order(spark, warehouse, order):
    header = "customer_id,updated_at,loyalty_points"
    earlier = "2025-05-01 12:00:00"
    later = "2025-05-01 23:00:00"
    files = {
        "a.csv": [f"1,{earlier},10", f"2,{later},20", "3,,30", f",{later},0"],
        "b.csv": [f"1,{earlier},11", f"2,{earlier},21", "4,,"],
    }
    master = KeyedTable(
        warehouse.table(RAW, "master"), "customer_id", min_rows_per_range=1
    )
    customers_df = source(
        spark,
        "raw_customers",
        *({"customer_id": id, "updated_at": earlier} for id in (1, 2, 3)),
    )
    for name in [*order, order[0]]:
        initialize_customer_master(master, customers_df)
        upsert_exports(
            master,
            exports.parse_exports(create_export_df(spark, name, header, *files[name])),
        )
    assert index_by_key(
        read_customer_master(master),
        "customer_id",
        "source_file",
        "loyalty_points",
        "email",
    ) == {
        1: ("b.csv", 11, None),
        2: ("a.csv", 20, None),
        3: (None, None, "ada@shop.example"),
        4: ("b.csv", None, None),
    }


def test_restart_merges_remaining_months_and_rerun_is_noop(
    spark, awkward_dir, tmp_path
):
    config = RunConfig(warehouse_dir=str(tmp_path))
    table_dir = tmp_path / "raw" / "customer_master"
    with stopping_before_commit("raw.customer_master", after=2), pytest.raises(Stopped):
        queries.customer_export_upsert(spark, awkward_dir, config)
    restart_rows = row_multiset(
        queries.customer_export_upsert(spark, awkward_dir, config)
    )
    files = set(table_dir.rglob("*"))
    assert (
        row_multiset(queries.customer_export_upsert(spark, awkward_dir, config))
        == restart_rows
    )
    assert set(table_dir.rglob("*")) == files
    assert restart_rows == row_multiset(
        queries.customer_export_upsert(spark, awkward_dir)
    )


def test_history_backfills_late_arriving_version_after_interruption(spark, warehouse):
    # The email addresses are synthetic.
    def ingest_export(file_name: str, *lines: str) -> list[tuple]:
        accepted_df, _ = exports.load_exports(
            warehouse,
            create_export_df(spark, file_name, "customer_id,email,updated_at", *lines),
        )
        update_customer_history(
            warehouse,
            source(spark, "raw_customers", {"updated_at": "2025-01-01"}),
            accepted_df,
        )
        rows = spark.table("gold.dim_customer_history").orderBy("valid_from").collect()
        return [
            (row.email[:3], str(row.valid_from), str(row.valid_to), row.is_current)
            for row in rows
        ]

    same_day_updates = (
        "1,typo@shop.example,2025-03-01 08:00:00",
        "1, ADA@shop.example,2025-03-01 09:00:00",
    )
    assert ingest_export("a.csv", *same_day_updates) == [
        ("ada", "2025-01-01", "9999-12-31", True)
    ]
    late_update = "1,bea@shop.example,2025-02-01 00:00:00"
    with stopping_before_commit("gold.dim_customer_history"), pytest.raises(Stopped):
        ingest_export("b.csv", late_update)
    expected = [
        ("ada", "2025-01-01", "2025-01-31", False),
        ("bea", "2025-02-01", "2025-02-28", False),
        ("ada", "2025-03-01", "9999-12-31", True),
    ]
    assert (
        ingest_export("b.csv", late_update)
        == ingest_export("a.csv", *same_day_updates)
        == expected
    )
