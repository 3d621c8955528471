"""Tests for source mixing: target sizes, tree-based shard allocation and the mixed output."""

import re
from collections import Counter, defaultdict
from itertools import compress, groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import row_multiset, index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tillhouse.llm import queries
from tillhouse.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_sources,
    find_closest_subset_sum,
    permute_draws,
    plan_mix,
    compute_shard_draws,
)


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_capped_source_shortfall_is_redistributed():
    assert compute_capped_targets(
        [10, 90, 400, 500], [3, 2, 1, 2], 1, 3
    ) == pytest.approx([30, 270, 700 / 3, 1400 / 3])
    assert compute_capped_targets([0, 10, 90], [1, 1, 0], 1, 3) == [0, 30, 0]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 90), max_size=7), st.floats(0, 200))
def test_closest_subset_sum_matches_brute_force(sizes, target):
    errors = (
        abs(sum(compress(sizes, mask)) - target)
        for mask in product([0, 1], repeat=len(sizes))
    )
    assert abs(
        sum(compress(sizes, find_closest_subset_sum(sizes, target))) - target
    ) == min(errors)


def test_closest_subset_sum_prefers_earlier_items_with_large_sizes():
    assert find_closest_subset_sum(
        [10**9, 10**9, 10**12, 10**8], 11 * 10**8
    ) == [True, False, False, True]


@pytest.mark.parametrize("shards", [1, 2, 7, 64])
def test_shards_are_balanced_and_cover_each_block_once(shards):
    quotas = np.array([300, 0, 1, 64, 35])
    blocks = defaultdict(list)
    for shard in range(shards):
        offsets, counts = compute_shard_draws(quotas, shards, shard, seed=5)
        assert abs(counts.sum() - 400 / shards) < 1
        for source in np.flatnonzero(counts):
            blocks[source] += permute_draws(
                offsets[source] + np.arange(counts[source]), quotas[source], [source]
            ).tolist()
    assert [sorted(blocks[source]) for source in range(5)] == [
        list(range(quota)) for quota in quotas
    ]


def test_shard_counts_follow_hypergeometric_distribution():
    counts = [
        compute_shard_draws(np.array([100, 300]), 5, 3, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(20, abs=0.2)
    assert np.var(counts) == pytest.approx(80 * 0.25 * 0.75 * 320 / 399, rel=0.1)


def test_mix_approximates_targets_on_sample_data(spark, sample_dir, sample_texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert all(row.size == size(sample_texts[row.doc_id]) for row in rows)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for *_, target in sources) == pytest.approx(
        sum(row.size for row in rows)
    )
    for source_index, (source, source_size, target) in enumerate(sources):
        assert source_size == sum(row.size for row in rows if row.source == source)
        assert target == pytest.approx(
            min(sources[0][2] * (1 + source_index % 3), 3 * source_size)
        )
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.01
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (n, "word " * (1 + n % 9), "en", "small" if n % 5 == 0 else "large")
            for n in range(600)
        ],
    )
    config = MixConfig({"small": 1, "large": 1}, block_words=10, blocks_per_shard=50)
    plan_df = plan_mix(docs, config).selectExpr(
        "inline(copies)", "doc_id", "source", "size"
    )
    repartitioned_plan_df = plan_mix(docs.repartition(7), config).selectExpr(
        "inline(copies)", "doc_id", "source", "size"
    )
    assert row_multiset(plan_df) == row_multiset(repartitioned_plan_df)

    mixed_ids = "".join(
        f"<{row.doc_id}>" for row in mix_sources(docs, config).collect()
    )
    shards = [
        list(rows)
        for _, rows in groupby(sorted(plan_df.collect()), lambda row: row.shard)
    ]
    assert len(shards) == 6 and mixed_ids.count("<") == sum(map(len, shards))
    for rows in shards:
        assert "".join(f"<{row.doc_id}>" for row in rows) in mixed_ids
        assert sum(row.size for row in rows) == pytest.approx(500, rel=0.15)
        assert 0.25 < np.mean([row.source == "small" for row in rows]) < 0.75


def test_handles_edge_case_rows(odd_docs):
    assert index_by_key(plan_mix(odd_docs, queries.TRAINING_MIX), "doc_id", "size") == {
        doc_id: size(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    mixed_df = mix_sources(odd_docs, queries.TRAINING_MIX)
    assert mixed_df.columns == odd_docs.columns
    repeat_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert [repeat_counts[doc_id] for doc_id in (1, 6, 7, -8, 2**62, None)] == [
        3,
        3,
        3,
        3,
        1,
        0,
    ]


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert mix_sources(no_docs, queries.TRAINING_MIX).isEmpty()
    plan_df = plan_mix(documents(spark, [(1, None)]), queries.TRAINING_MIX)
    assert index_by_key(plan_df, "doc_id", "target", "copies") == {1: (0, [])}
