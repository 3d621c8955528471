"""Test that operators match naive reference implementations when their work is split across partitions."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.helpers import (
    row_multiset,
    index_by_key,
    with_read_counter,
    create_df,
    measure_shuffle_bytes,
)
from tillhouse.functions import named
from tillhouse.operators.graphs import connected_components, trace_to_root
from tillhouse.operators.joins import as_of_join, skew_join
from tillhouse.operators.ordering import (
    exact_percentile,
    running_totals,
    with_position,
    with_rank,
)
from tillhouse.operators.outliers import find_outliers
from tillhouse.operators.timeline import along_timeline, previous_value, running_sum
from tillhouse.operators.units import cents_to_dollars
from tillhouse.operators.versions import compare_versions, deduplicate

START_DATE = date(2024, 1, 1)


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def scores(spark):
    rng = Random(2)
    return create_df(
        spark,
        id=range(400),
        team=rng.choices(["big", "big", "big", "small", None], k=400),
        score=rng.choices([None, -1, 0, 0, 0, 0, *range(12)], k=400),
        amount=rng.choices(range(-5, 9), k=400),
    )


@pytest.mark.parametrize("id_spread", [1, 2**52])
def test_blockwise_timeline_matches_window_functions(spark, id_spread):
    rng = Random(1)
    df = create_df(
        spark,
        key=rng.choices([1, 1, 1, 1, 1, 2, 2, *range(3, 9)], k=600),
        day=[START_DATE + timedelta(rng.randrange(4)) for _ in range(600)],
        id=[id_spread * i for i in rng.sample(range(-1000, 1000), 600)],
        amount=rng.choices(range(-5, 9), k=600),
        note=rng.choices([None, None, "a", "b"], k=600),
    )
    measures = {
        "balance": running_sum("amount"),
        "recency": running_sum("1", newest_first=True),
        "before": previous_value("note"),
        "after": previous_value("note", newest_first=True),
    }
    asc_window = "OVER (PARTITION BY key ORDER BY day, id)"
    expected_df = df.selectExpr(
        "*",
        f"sum(amount) {asc_window}",
        "row_number() OVER (PARTITION BY key ORDER BY day DESC, id DESC)",
        f"lag(note) {asc_window}",
        f"lead(note) {asc_window}",
    ).toDF(*df.columns, *measures)
    assert row_multiset(
        along_timeline(df, "key", "day", "id", measures, block_rows=50)
    ) == row_multiset(expected_df)


@pytest.mark.parametrize(("keys", "passes"), [(100, 2), (2, 3)])
def test_timeline_sizes_in_one_pass_and_adds_summary_pass_only_for_hot_keys(
    spark, keys, passes
):
    df, read_counter = with_read_counter(
        spark.range(600).selectExpr("id", f"id % {keys} AS key", "id DIV 200 AS day")
    )
    result_df = along_timeline(
        df, "key", "day", "id", {"place": running_sum("1")}, block_rows=50
    )
    assert index_by_key(result_df, "id", "place") == {
        i: i // keys + 1 for i in range(600)
    }
    assert read_counter.value == passes * 600


def test_timeline_block_size_scales_with_row_count(
    spark, configure, many_slices, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "64"})
    monkeypatch.setattr("tillhouse.operators.timeline.MAX_BLOCKS", 4)
    df = spark.range(6400).selectExpr("id", "id DIV 6400 AS key", "id DIV 6400 AS day")
    result = along_timeline(
        df, "key", "day", "id", {"place": running_sum("1")}, block_rows=64
    )
    result = result.withColumn("task", spark_partition_id()).toPandas()
    assert len(result) == 6400 and (result.place == result.id + 1).all()
    assert 2 <= result.task.nunique() <= 6


def test_timeline_sizing_handles_nulls_duplicates_and_empty_input(spark):
    df = spark.range(300).selectExpr("id", "id % 2 AS key", "id DIV 100 AS day")
    dirty_df = (
        df.union(df)
        .union(df.selectExpr("id", "NULL", "day"))
        .union(df.selectExpr("NULL", "key", "day"))
    )
    for sizing_df in (dirty_df, df.limit(0)):
        result_df = along_timeline(
            df,
            "key",
            "day",
            "id",
            {"place": running_sum("1")},
            sizing_df,
            block_rows=50,
        )
        assert index_by_key(result_df, "id", "place") == {
            i: i // 2 + 1 for i in range(300)
        }


@pytest.mark.parametrize("within", [[], ["team"]])
def test_positions_ranks_and_totals_match_window_functions(many_slices, scores, within):
    partition_clause = "PARTITION BY team" if within else ""
    order_by = [desc("score"), "id"]
    window = f"OVER ({partition_clause} ORDER BY score DESC, id)"
    assert row_multiset(with_position(scores, "n", order_by, within)) == row_multiset(
        scores.selectExpr("*", f"row_number() {window} AS n")
    )
    assert row_multiset(with_rank(scores, "n", "score", within)) == row_multiset(
        scores.selectExpr(
            "*", f"rank() OVER ({partition_clause} ORDER BY score DESC) AS n"
        )
    )
    assert row_multiset(
        running_totals(scores, {"sum": "amount"}, order_by, within)
    ) == row_multiset(
        scores.selectExpr(
            "*",
            f"sum(amount) {window} - amount AS before",
            f"sum(amount) OVER ({partition_clause}) AS total",
        )
    )


def test_exact_percentiles_match_numpy(spark, many_slices):
    rng = Random(3)
    groups = {
        size: rng.choices([0, 0, 0, *range(-50, 9000, 37)], k=size)
        for size in (1, 2, 5, 11, 300)
    }
    df = create_df(
        spark,
        size=[size for size, cents in groups.items() for _ in cents],
        value=[
            Decimal(value).scaleb(-2) for cents in groups.values() for value in cents
        ],
    )
    counts_df = running_totals(
        df.groupBy("size", "value").agg(*named(n="count(*)")),
        {"n": "n"},
        ["value"],
        ["size"],
    )
    percentiles = (0, 25, 50, 90, 100)
    agg_exprs = {
        f"p{percentile}": exact_percentile("value", "n", percentile)
        for percentile in percentiles
    }
    for size, actual in index_by_key(
        counts_df.groupBy("size").agg(*named(**agg_exprs)), "size", *agg_exprs
    ).items():
        assert [float(100 * value) for value in actual] == pytest.approx(
            np.percentile(groups[size], percentiles)
        )


def test_as_of_join_finds_latest_change_across_months_and_years(spark):
    rng = Random(4)
    days = [START_DATE + timedelta(offset) for offset in range(0, 1200, 5)]
    changes = [
        (key, day)
        for key, count in {1: 100, 2: 3, 3: 1}.items()
        for day in rng.sample(days, count)
    ]
    probes = [
        (key, day)
        for key in (1, 2, 3, 4, None)
        for day in [*days, days[0], None, date(9999, 12, 31)]
    ]
    joined_df = as_of_join(
        create_df(
            spark, key=(key for key, _ in probes), day=(day for _, day in probes)
        ),
        create_df(
            spark, key=(key for key, _ in changes), since=(day for _, day in changes)
        ),
        "key",
        "day",
        "since",
    )
    assert row_multiset(joined_df) == Counter(
        (
            key,
            day,
            max(
                (
                    since
                    for change_key, since in changes
                    if change_key == key and day and since <= day
                ),
                default=None,
            ),
        )
        for key, day in probes
    )


def test_skew_join_splits_partitions_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 4 = 0, id % 97, 1) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = (
        spark.range(500).groupBy(*named(key="id % 97")).agg(*named(weight="max(id)"))
    )

    def uses_skew_optimization(joined_df) -> bool:
        result_df = joined_df.groupBy("key").agg(*named(top="max(payload % weight)"))
        result_df.collect()
        return "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_optimization(skew_join(facts_df, lookup_df, "key", "left"))
    assert not uses_skew_optimization(facts_df.join(lookup_df, "key", "left"))


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = Random(5).sample(range(1000, 2000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 900) for leaf in range(100, 400)),
        (1, 2),
        (2, 3),
        (3, 1),
        (1, 2),
        (7, 7),
    ]
    result_df = connected_components(
        create_df(spark, a=(a for a, _ in edges), b=(b for _, b in edges)), "a", "b"
    )
    components = [chain, [*range(100, 400), 900], [1, 2, 3]]
    assert index_by_key(result_df, "node", "component") == {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


def test_trace_to_root_classifies_rooted_orphaned_and_cyclic_nodes_at_any_depth(spark):
    parents = {0: None, **{node: node - 1 for node in range(1, 300)}}
    parents |= {node: node - 1 for node in range(1000, 1400)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2003}
    result_df = trace_to_root(
        create_df(spark, id=parents, parent=parents.values()), "id", "parent"
    )
    assert index_by_key(
        result_df, "id", "link_status", "root_id", "depth", "id_path"
    ) == {
        **{
            node: ("rooted", 0, node, "/".join(map(str, range(node + 1))))
            for node in range(300)
        },
        **dict.fromkeys(range(1000, 1400), ("orphaned", None, None, None)),
        **dict.fromkeys(range(2000, 2005), ("cyclic", None, None, None)),
    }


def test_find_outliers_excludes_values_exactly_at_threshold(spark):
    # With mean 0 and sample standard deviation 1, the value 3 is exactly at the threshold under any scale or offset.
    boundary_values = [3, -1, -1, -1, *[0] * 9]
    groups = {
        scale: [1_000_003 + scale * value for value in boundary_values]
        for scale in range(1, 40)
    }
    groups |= {
        100: [*boundary_values, 0],
        101: [7] * 30,
        102: [5],
        103: [2**62, *[0] * 20],
        104: [-50, None, *[1] * 20],
    }
    # The first value is just below the threshold, and its square overflows a 64-bit integer.
    groups[105] = [
        3_200_000_000,
        *[-1_067_000_000] * 3,
        5_000_000,
        -5_000_000,
        *[0] * 7,
    ]
    df = create_df(
        spark,
        key=[key for key, values in groups.items() for _ in values],
        value=[value for values in groups.values() for value in values],
    )
    assert index_by_key(find_outliers(df, "key", "value"), "key", "value") == {
        100: 3,
        103: 2**62,
        104: -50,
    }


def test_deduplicate_keeps_whole_row_and_breaks_ties_by_content(spark):
    df = create_df(
        spark,
        id=[1, 1, 1, 1, 2],
        at=[None, 5, 5, 5, None],
        a=["z", None, "b", "B", None],
        b=[9, 8, None, 7, 1],
    )
    assert index_by_key(
        deduplicate(df, ["id"], ["at"]), "id", "at", "a", "b", "version_count"
    ) == {
        1: (5, "b", None, 4),
        2: (None, None, 1, 1),
    }


def test_sql_model_keeps_input_cached_and_leaves_no_temp_views(spark):
    df = spark.range(3).cache()
    deduplicate(df, ["id"], ["id"])
    assert df.storageLevel.useMemory
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]
    df.unpersist()


def test_compare_versions_is_null_safe(spark):
    old_df = create_df(spark, id=[1, 2, 3], a=[None, None, 1], b=[1, 1, 1])
    new_df = create_df(spark, id=[1, 2, 4], a=[None, 5, 1], b=[1, None, 1])
    assert index_by_key(
        compare_versions(old_df, new_df, "id", ["a", "b"]),
        "id",
        "change_type",
        "changed_columns",
    ) == {
        1: ("unchanged", None),
        2: ("updated", "a,b"),
        3: ("deleted", None),
        4: ("inserted", None),
    }


@pytest.mark.parametrize(
    ("places", "expected"),
    [
        (2, ["-2.50", "1.49", "0.05"]),
        (1, ["-2.5", "1.5", "0.1"]),
        (0, ["-3", "1", "0"]),
    ],
)
def test_cents_to_dollars_rounds_half_away_from_zero(spark, places, expected):
    dollars_df = cents_to_dollars(
        create_df(spark, amount=[-250, 149, 5, None]), ["amount"], places
    )
    assert [str(row.amount) for row in dollars_df.collect()] == [*expected, "None"]


def test_find_outliers_does_not_shuffle_full_inlier_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(10_000).selectExpr(
        "id",
        "id % 10 AS key",
        "IF(id < 20, 1000, id % 7) AS size",
        "rpad(string(id), 500, '.') AS note",
    )
    outliers_df = find_outliers(df, "key", "size")
    assert measure_shuffle_bytes(outliers_df) < 10_000 * 500 / 20
    assert row_multiset(outliers_df, "id") == {(i,): 1 for i in range(20)}


def test_find_outliers_computes_once_keeps_duplicates_and_excludes_nulls(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sizes = [900, 900, None, *[1] * 40]
    df, read_counter = with_read_counter(
        create_df(spark, key=[0] * len(sizes) + [None] * len(sizes), size=sizes * 2)
    )
    assert [
        (row.key, row.size) for row in find_outliers(df, "key", "size").collect()
    ] == [(0, 900)] * 2
    # One pass for the statistics, one for the distinct values and one to fetch the outliers.
    assert read_counter.value == 3 * 2 * len(sizes)
    assert not find_outliers(df.limit(0), "key", "size").collect()
