"""Test stored tables, upserts, CSV loading and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.helpers import (
    Stopped,
    row_multiset,
    index_by_key,
    create_df,
    source,
    stopping_before_commit,
    stopping_before_statement,
)
from tillhouse.sources import stored_table
from tillhouse.sources.csv_files import MalformedCsvError, read_csv, seed, write_csv
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.upsert import KeyedTable
from tillhouse.sources.warehouse import GOLD, RAW, Warehouse

CATEGORY_HEADER = "category_id,category_name,department,created_at,parent_category_id\n"


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_can_read_from_target_table(spark, warehouse):
    table = warehouse.table(GOLD, "numbers")
    table.replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id", "'new' AS note"))
    assert (
        ids(table.read())
        == ids(spark.table("gold.numbers").filter("note = 'new'"))
        == [10, 11, 12]
    )
    assert ids(original_df) == [0, 1, 2]


def test_uncommitted_write_is_not_visible(spark, warehouse):
    table = warehouse.table(GOLD, "numbers")
    table.replace(spark.range(2))
    with stopping_before_commit("gold.numbers"), pytest.raises(Stopped):
        table.append(spark.range(5, 7))
    assert ids(table.read()) == ids(spark.table("gold.numbers")) == [0, 1]

    table.append(spark.range(5, 7))
    assert ids(table.read()) == ids(spark.table("gold.numbers")) == [0, 1, 5, 6]
    assert len(table.unused_folders()) == 1


def test_batch_append_is_idempotent(spark, warehouse):
    table = warehouse.table(GOLD, "numbers")
    for batch_id in (0, 0, 1, 1):
        table.append(
            spark.range(2).selectExpr(f"id + {10 * batch_id} AS id", "id AS part"),
            "part",
            batch_id,
        )
    assert ids(table.read()) == ids(spark.table("gold.numbers")) == [0, 1, 10, 11]
    assert ids(table.read_partitions([1, 7])) == [1, 11]
    assert ids(table.read_last_write()) == [10, 11]
    assert ids(table.read_partitions([])) == []
    with pytest.raises(ValueError, match="progress stands at 0"):
        table.append(table.read(), "part", batch_id=0)


def test_compaction_leaves_old_folders_unreferenced(spark, warehouse):
    table = warehouse.table(GOLD, "numbers")
    for batch_id in (0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    assert table.unused_folders() == []
    table.replace(table.read())
    table.append(spark.range(2, 3), batch_id=2)
    assert ids(table.read()) == [0, 1, 2]
    assert len(table.unused_folders()) == 2
    assert not [
        file
        for file in table.read().inputFiles()
        for folder in table.unused_folders()
        if Path(folder).name in file
    ]


def test_appended_column_is_null_for_existing_rows(spark, warehouse):
    table = warehouse.table(GOLD, "numbers")
    table.append(create_df(spark, id=[1]))
    table.append(create_df(spark, id=[2], points=[7]))
    for df in (table.read(), spark.table("gold.numbers")):
        assert index_by_key(df, "id", "points") == {1: None, 2: 7}


def test_empty_partitioned_table_preserves_schema(spark, warehouse):
    table = warehouse.table(GOLD, "numbers")
    table.replace(spark.range(0).selectExpr("'x' AS part", "id"), "part")
    assert table.read().dtypes == [("part", "string"), ("id", "bigint")]
    assert table.read().isEmpty() and spark.table("gold.numbers").isEmpty()


def test_register_stored_tables_handles_special_characters_in_path(spark, tmp_path):
    root = str(tmp_path / "the shop's files")
    Warehouse(spark, root).table(GOLD, "numbers").replace(spark.range(2))
    spark.sql("DROP TABLE gold.numbers")
    Warehouse(spark, root).register_stored_tables()
    assert ids(spark.table("gold.numbers")) == [0, 1]


@pytest.mark.parametrize("columns", ["id BIGINT", "other STRING"])
def test_replace_overwrites_dangling_catalog_entry(spark, warehouse, tmp_path, columns):
    table = warehouse.table(GOLD, "dangling")
    spark.sql(f"DROP TABLE IF EXISTS {table.name}")
    spark.sql(
        f"CREATE TABLE {table.name} ({columns}) USING parquet LOCATION '{tmp_path / 'gone'}'"
    )
    table.replace(spark.range(2))
    assert ids(spark.table(table.name)) == [0, 1]


def test_replace_rejects_managed_table_with_same_name(spark, warehouse):
    table = warehouse.table(GOLD, "owned_by_someone_else")
    spark.range(1).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not an external table"):
        table.replace(spark.range(5, 9))
    assert ids(spark.table(table.name)) == [0]
    spark.sql(f"DROP TABLE {table.name}")


def test_append_rejects_view_with_same_name(spark, warehouse):
    table = warehouse.table(GOLD, "defined_by_someone_else")
    spark.sql(f"CREATE VIEW {table.name} AS SELECT 0 AS id")
    with pytest.raises(ValueError, match="not an external table"):
        table.append(spark.range(5, 9))
    assert ids(spark.table(table.name)) == [0]


def test_upsert_rewrites_only_affected_key_ranges(spark, warehouse):
    target = KeyedTable(warehouse.table(GOLD, "keyed"), "id", min_rows_per_range=10)
    target.replace(spark.range(30).selectExpr("id", "'old' AS state"))
    files_before = set(target.read().inputFiles())
    target.upsert(create_df(spark, id=[25, 31], state=["new", "new"], points=[1, 2]))

    expected = {
        **dict.fromkeys(range(30), ("old", None)),
        25: ("new", 1),
        31: ("new", 2),
    }
    assert index_by_key(target.read(), "id", "state", "points") == expected
    assert index_by_key(spark.table("gold.keyed"), "id", "state", "points") == expected
    assert (
        len(files_before) == 3
        and len(files_before.intersection(target.read().inputFiles())) == 2
    )


@pytest.mark.parametrize("key", ["id", "xxhash64(id)", "IF(id = 7, 5000000000, id)"])
def test_small_upsert_rewrites_few_files_by_default_for_any_key_distribution(
    spark, warehouse, key
):
    target = KeyedTable(warehouse.table(GOLD, "keyed"), "id")
    target.replace(spark.range(200_000).selectExpr(f"{key} AS id", "'old' AS state"))
    files_before = set(target.read().inputFiles())
    changes_df = spark.range(199_999, 200_001).selectExpr(
        f"{key} AS id", "'new' AS state"
    )
    assert len(target.read_keys(changes_df).inputFiles()) <= 2
    target.upsert(changes_df)
    assert (
        len(files_before) == 20
        and len(files_before.intersection(target.read().inputFiles())) >= 18
    )
    assert row_multiset(target.read().groupBy("state").count()) == {
        ("old", 199_999): 1,
        ("new", 2): 1,
    }


def test_upsert_splits_oversized_key_ranges(spark, warehouse):
    target = KeyedTable(warehouse.table(GOLD, "keyed"), "id", min_rows_per_range=10)
    target.replace(spark.range(0))
    for start in (0, 50, -50):
        target.upsert(spark.range(start, start + 50))
    assert ids(target.read()) == list(range(-50, 100))
    assert max(row_multiset(target.table.read(), "id_range").values()) < 20


@pytest.mark.parametrize("statements", range(4))
def test_upsert_is_atomic_when_interrupted_between_catalog_statements(
    spark, warehouse, statements
):
    target = KeyedTable(warehouse.table(GOLD, "keyed"), "id")
    target.replace(spark.range(1))
    with stopping_before_statement(after=statements), pytest.raises(Stopped):
        target.upsert(spark.range(2))
    assert ids(spark.table("gold.keyed")) == ([0] if statements < 3 else [0, 1])

    target.upsert(spark.range(0))
    assert ids(spark.table("gold.keyed")) == [0, 1]
    assert spark.sql("SHOW TABLES IN gold LIKE 'keyed*'").count() == 2


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_small_appends_are_compacted(spark, warehouse, monkeypatch, partition_by):
    monkeypatch.setattr(stored_table, "APPENDS_PER_FOLD", 3)
    table = warehouse.table(GOLD, "numbers")
    folder_counts = []
    for batch_id in range(11):
        table.append(
            spark.range(batch_id, batch_id + 1).selectExpr("id", "0 AS part"),
            partition_by,
            batch_id,
            sort_by="id",
        )
        folder_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert (
        ids(warehouse.table(GOLD, "numbers").read())
        == ids(spark.table("gold.numbers"))
        == list(range(11))
    )


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    # Synthetic test addresses.
    addresses = [
        " pad ",
        "\ttab ",
        'a, "b"',
        '"',
        '""',
        "x\ny\r\nz\r",
        "\n",
        "back\\",
        '\\"',
        "#1",
        "null",
        "🙂" * 30_000,
    ]
    addresses += ["lone\rreturn", "\ufeffmark", "\u2028\x85", "nul\x00"]
    rows = [
        {"shipping_address": address, "created_at": "2025-03-09 02:30:00.000007"}
        for address in addresses
    ]
    null_row = dict.fromkeys(source(spark, "raw_orders").columns)
    orders_df = source(spark, "raw_orders", *rows, null_row, {"payment_method": ""})
    write_csv(orders_df, str(tmp_path / "orders"))
    loaded_df = read_csv(spark, str(tmp_path / "orders"), orders_df.schema)
    assert row_multiset(loaded_df) == row_multiset(
        source(spark, "raw_orders", *rows, null_row, {"payment_method": None})
    )


def test_csv_round_trip_preserves_nul_characters_adjacent_to_quote(spark, tmp_path):
    orders_df = source(spark, "raw_orders", {"shipping_address": '\x00"\x00\x00'})
    write_csv(orders_df, str(tmp_path / "orders"))
    assert row_multiset(
        read_csv(spark, str(tmp_path / "orders"), orders_df.schema)
    ) == row_multiset(orders_df)


def test_seed_loads_gzip_csv_unchanged_into_zstd_parquet(spark, warehouse, tmp_path):
    # Synthetic test address.
    orders_df = source(
        spark, "raw_orders", {"shipping_address": 'a, "b"\r\nc'}, {"order_id": 2}
    )
    write_csv(orders_df, str(tmp_path / "orders.csv"), compression="gzip")
    assert {file.suffix for file in tmp_path.glob("orders.csv/part-*")} == {".gz"}
    seed(warehouse, str(tmp_path), ["raw_orders"])
    assert row_multiset(warehouse.table(RAW, "raw_orders").read()) == row_multiset(
        orders_df
    )
    file_metadata = [
        pq.read_metadata(file) for file in tmp_path.rglob("part-*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


@pytest.mark.parametrize(
    # Deliberately malformed test files.
    "content",
    [
        f"{CATEGORY_HEADER}two,saws,tools,2025-01-01,\n",
        f"{CATEGORY_HEADER}2,saws\n",
        f"{CATEGORY_HEADER}2,saws,tools,2025-01-01,1,extra\n",
        f"{CATEGORY_HEADER}2,saws,tools,2025-02-30,\n",
        f'{CATEGORY_HEADER}2,"sa"ws",tools,2025-01-01,\n',
        f'{CATEGORY_HEADER}2,"saws,tools,2025-01-01,\n3,"axes,tools,2025-01-01,\n',
        "category_id,department,category_name,created_at,parent_category_id\n2,tools,saws,2025-01-01,\n",
    ],
    ids=[
        "not a number",
        "too few fields",
        "too many fields",
        "no such date",
        "stray quote",
        "two open",
        "header",
    ],
)
def test_seed_rejects_malformed_csv_and_preserves_existing_table(
    warehouse, tmp_path, content
):
    csv_path = tmp_path / "categories.csv"
    csv_path.write_text(f"{CATEGORY_HEADER}1,clamps,tools,2025-01-01,\n")
    seed(warehouse, str(tmp_path), ["raw_categories"])
    csv_path.write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|never closed"):
        seed(warehouse, str(tmp_path), ["raw_categories"])
    assert row_multiset(
        warehouse.table(RAW, "raw_categories").read(), "category_name"
    ) == Counter([("clamps",)])


def test_seed_rejects_unclosed_final_quote_and_preserves_existing_table(
    spark, warehouse, tmp_path
):
    # Synthetic test file, deliberately corrupted after the first load.
    header = ",".join(source(spark, "raw_customers").columns)
    csv_path = tmp_path / "customers.csv"
    csv_path.write_text(f"{header}\n1,,,,,,,,,direct\n2,,,,,,,,,direct\n")
    seed(warehouse, str(tmp_path), ["raw_customers"])
    csv_path.write_text(csv_path.read_text().replace("direct", '"direct', 1))
    with pytest.raises(MalformedCsvError, match="customers.csv"):
        seed(warehouse, str(tmp_path), ["raw_customers"])
    assert row_multiset(spark.table("raw.raw_customers"), "acquisition_channel") == {
        ("direct",): 2
    }


@pytest.mark.parametrize("amount", ['"1,5"', "1.005", "1e3", " 1", "$1", ".", "1" * 17])
def test_seed_rejects_malformed_amount_and_preserves_existing_table(
    spark, warehouse, tmp_path, amount
):
    # Synthetic test files; the second is deliberately malformed.
    header = ",".join(source(spark, "raw_customers").columns)
    csv_path = tmp_path / "customers.csv"
    csv_path.write_text(f"{header}\n1,,,,,,,,-1.500,\n")
    seed(warehouse, str(tmp_path), ["raw_customers"])
    csv_path.write_text(f"{header}\n1,,,,,,,,{amount},\n")
    with pytest.raises(Exception, match="no plain decimal"):
        seed(warehouse, str(tmp_path), ["raw_customers"])
    assert row_multiset(
        spark.table("raw.raw_customers"), "customer_lifetime_value"
    ) == {(-1.5,): 1}


def test_read_csv_preserves_quoted_newlines_with_lf_and_crlf_line_endings(
    spark, tmp_path
):
    notes = ["a\r\nb", "a\nb", "a\rb", "a\r"]
    for name, line_ending in {"crlf": "\r\n", "lf": "\n"}.items():
        lines = ["id,note", *(f'1,"{note}"' for note in notes), "2,plain", ""]
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(lines).encode())
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("id BIGINT, note STRING"))
    assert row_multiset(df, "note") == {(note,): 2 for note in [*notes, "plain"]}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_cluster_session)
