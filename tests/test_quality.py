"""Test that data quality checks detect known violations, both individually and in a suite."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.helpers import (
    single_row_as_strings,
    row_multiset,
    index_by_key,
    create_df,
    source,
)
from tillhouse.plans.shop import Shop
from tillhouse.quality import checks, suite
from tillhouse.quality.profile import profile_columns
from tillhouse.quality.queries import silver_rejects
from tillhouse.run import DEFAULT_RUN_DATE
from tillhouse.sources import scratch
from tillhouse.sources.schemas import SHOP_SOURCES


@pytest.fixture
def tables(spark):
    return {
        "child": create_df(
            spark,
            code=["a", "a", "a", "A", "b", "b", None, None],
            size=[1, 5, 0, 6, 3, 3, None, 3],
            is_main=[True, True, False, True, True, None, False, False],
            seen_on=[date(2025, 6, 17), *[None] * 7],
        ),
        "parent": create_df(spark, code=["b", "b", None]),
    }


def test_individual_checks_return_violations(tables):
    child_df, parent_df = tables.values()
    assert checks.check_not_null(child_df, "code").count() == 2
    assert index_by_key(checks.check_unique(child_df, "code"), "code", "row_count") == {
        "a": 3,
        "b": 2,
    }
    assert index_by_key(
        checks.check_accepted_values(child_df, "code", ["a"]), "code", "row_count"
    ) == {"A": 1, "b": 2}
    assert index_by_key(
        checks.check_relationships(child_df, "code", parent_df), "code", "row_count"
    ) == {"a": 3, "A": 1}
    assert index_by_key(
        checks.check_accepted_range(child_df, "size", 1, 5), "size", "side"
    ) == {0: "below", 6: "above"}
    assert set(
        row_multiset(checks.check_unique_combination(child_df, ["code", "is_main"]))
    ) == {("a", True, 2), (None, False, 2)}
    assert set(row_multiset(checks.check_expression(child_df, "size < 5"), "size")) == {
        (5,),
        (6,),
    }
    assert index_by_key(
        checks.check_single_primary(child_df, "code", "is_main"),
        "code",
        "primary_count",
    ) == {"a": 2}


def test_suite_failure_counts_match_individual_checks(tables):
    suite_checks = [
        *suite.primary_key("child", "code"),
        suite.accepted_values("child", "code", ["a"]),
        suite.relationships("child", "code", "parent"),
        suite.expression("child", "size", "size < 5"),
        suite.single_primary("child", "code", "is_main"),
        suite.recency("child", "seen_on", 14, DEFAULT_RUN_DATE),
    ]
    assert index_by_key(
        suite.run_checks(tables.get, suite_checks), "check_name", "failures", "status"
    ) == {
        "unique": (2, "fail"),
        "not_null": (2, "fail"),
        "accepted_values": (2, "fail"),
        "relationships": (4, "fail"),
        "expression": (2, "fail"),
        "single_primary": (1, "fail"),
        "recency": (0, "pass"),
    }


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_parent_key_violations_are_independent_of_relationship_checks(spark, kind):
    ids_by_table = {
        "parent": [1, 1, 2, 3, 3, 3, None, None],
        "child": [1, 2, 2, 4, 4, None],
        "other": [3, 5],
    }
    dfs = {
        name: create_df(spark, id=values).selectExpr(f"{kind}(id) AS id")
        for name, values in ids_by_table.items()
    }
    dfs["empty"] = dfs["parent"].limit(0)
    key_checks = [*suite.primary_key("parent", "id"), suite.unique("empty", "id")]
    child_parent_pairs = [
        ("child", "parent"),
        ("empty", "parent"),
        ("other", "parent"),
        ("parent", "empty"),
    ]

    def collect_violations(suite_checks: list[suite.Check]):
        return row_multiset(
            suite.find_violations(dfs.get, suite_checks),
            "check_name",
            "table_name",
            "offending_value",
            "row_count",
        )

    relationship_checks = [
        suite.relationships(child, "id", parent) for child, parent in child_parent_pairs
    ]
    key_violations = collect_violations(key_checks)
    orphans = collect_violations(relationship_checks)
    assert set(key_violations) == {
        ("unique", "parent", "1", 2),
        ("unique", "parent", "3", 3),
        ("not_null", "parent", None, 2),
    }
    assert {row[1:] for row in orphans if row[1] != "parent"} == {
        ("child", "4", 2),
        ("other", "5", 1),
    }
    assert (
        collect_violations(key_checks + relationship_checks) == key_violations + orphans
    )


def test_violation_partition_size_stays_bounded_as_cardinality_grows(
    spark, configure, monkeypatch, tmp_path
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    monkeypatch.setattr(scratch, "SMALL_TASK_BYTES", 64_000, raising=False)
    original_conf = spark.conf.getAll
    max_partition_rows = []
    for row_count in (20_000, 120_000):
        path = str(tmp_path / f"{row_count} ids, 100%")
        spark.range(0, row_count, 1, 1).selectExpr("xxhash64(id) AS id").write.parquet(
            path
        )
        dfs = {"child": spark.read.parquet(path), "parent": spark.range(1)}
        orphans_df = suite.find_violations(
            dfs.get, [suite.relationships("child", "id", "parent")]
        )
        rows_per_partition = (
            orphans_df.groupBy(spark_partition_id(), input_file_name())
            .count()
            .toPandas()["count"]
        )
        assert rows_per_partition.sum() == row_count
        max_partition_rows.append(rows_per_partition.max())
    assert max_partition_rows[1] < 2 * max_partition_rows[0]
    assert spark.conf.getAll == original_conf


def test_checks_respect_session_config(spark, configure):
    configure(
        {"spark.sql.session.timeZone": "Asia/Tokyo", "spark.sql.ansi.enabled": "false"}
    )
    df = spark.range(2).selectExpr(
        "timestamp_seconds(id * 0) AS at", "1 DIV id AS share"
    )
    violations_df = suite.find_violations(
        lambda _: df, [suite.unique("rows", "at"), suite.not_null("rows", "share")]
    )
    assert row_multiset(violations_df, "offending_value", "row_count") == {
        ("1970-01-01 09:00:00", 2): 1,
        (None, 1): 1,
    }


def test_enforce_checks_reports_every_failed_check(tables):
    suite.enforce_checks(tables.get, [suite.relationships("parent", "code", "child")])
    failing_checks = [
        suite.unique("parent", "code"),
        suite.recency("child", "seen_on", 13, DEFAULT_RUN_DATE),
    ]
    with pytest.raises(suite.ChecksFailedError) as exc_info:
        suite.enforce_checks(tables.get, failing_checks)
    assert set(str(exc_info.value).split(", ")) == {
        "unique on parent.code",
        "recency on child.seen_on",
    }


@pytest.mark.parametrize(
    ("age", "expected"),
    [
        (timedelta(microseconds=-1), ["-1", "pass"]),
        (timedelta(days=1), ["86400", "pass"]),
        (timedelta(days=1, seconds=1), ["86401", "warn"]),
        (timedelta(days=7, seconds=1), ["604801", "error"]),
    ],
)
def test_source_freshness_ignores_dst_transition(spark, configure, age, expected):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    now = datetime(2025, 3, 9, 12)
    orders_df = source(spark, "raw_orders", {"created_at": now - age})
    assert (
        single_row_as_strings(
            checks.check_source_freshness(orders_df, "created_at", now),
            "age_seconds",
            "status",
        )
        == expected
    )


def test_scd2_integrity_detects_violations_in_external_history(spark):
    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    history_df = create_df(
        spark,
        item=["sound", "inverted", "twice", "twice", "closed"],
        sk=[1, 2, 3, 3, 4],
        valid_from=[day1, day2, day1, day1, day1],
        valid_to=[day1, day1, day2, day2, day2],
        is_current=[True, True, False, True, None],
    )
    assert set(row_multiset(checks.check_scd2_integrity(history_df, "item", "sk"))) == {
        ("inverted", "inverted_interval", 1),
        ("twice", "repeated_key", 1),
        ("closed", "no_current_row", 1),
    }


def test_profile_covers_all_columns_including_empty_tables(spark):
    df = create_df(spark, word=["é🙂", "é🙂", "É", None], number=[1, 1, None, None])
    assert set(row_multiset(profile_columns({"full": df, "empty": df.limit(0)}))) == {
        ("full", "word", 4, 1, 2, 5),
        ("full", "number", 4, 2, 1, None),
        ("empty", "word", 0, 0, 0, 0),
        ("empty", "number", 0, 0, 0, None),
    }


def test_staged_and_quarantined_row_counts_sum_to_raw_count(spark, awkward_dir):
    silver_rejects(spark, awkward_dir)
    shop = Shop(spark, awkward_dir)
    for name in SHOP_SOURCES:
        raw_df = shop.read(name)
        quarantined_df = spark.table(f"quarantine.{name}")
        assert quarantined_df.columns == [*raw_df.columns, "failed_column", "reason"]
        assert (
            quarantined_df.count() + shop.read(name.replace("raw_", "stg_")).count()
            == raw_df.count()
        )
