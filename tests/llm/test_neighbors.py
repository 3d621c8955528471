"""Tests for the learned partition index, validated against brute-force search."""

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tillhouse.llm import neighbors, queries
from tillhouse.llm.neighbors import LearnedIndex, nearest_neighbors
from tillhouse.llm.routing import balanced_partition, build_knn_graph

VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centers = 3 * rng.normal(size=(20, 12))
    return (centers[np.arange(count) % 20] + rng.normal(size=(count, 12))).astype(
        np.float32
    )


def brute_force_neighbors(vectors: dict, query_ids) -> dict:
    """Return the distances to each query's ten nearest neighbors, keyed by (query_id, rank, vec_id)."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    nearest = {}
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix - np.array(vectors[query_id], np.float64), axis=1
        ).tolist()
        ranked = sorted(pair for pair in zip(distances, ids) if pair[1] != query_id)[
            :10
        ]
        nearest |= {
            (query_id, rank, vec_id): distance
            for rank, (distance, vec_id) in enumerate(ranked, 1)
        }
    return nearest


def recall(results, vectors: dict, query_ids) -> float:
    """Validate the count, order and scores of the results, then return recall@10."""
    results, expected = sorted(results.collect()), brute_force_neighbors(
        vectors, query_ids
    )
    assert [row[:2] for row in results] == sorted(key[:2] for key in expected)
    assert results == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in results:
        difference = np.array(vectors[row.query_id], np.float64) - vectors[row.vec_id]
        assert row.score == pytest.approx(np.linalg.norm(difference), rel=1e-12)
    return len(
        {(row.query_id, row.vec_id) for row in results}
        & {(key[0], key[2]) for key in expected}
    ) / len(expected)


def test_partitions_are_balanced_and_preserve_most_edges():
    graph = build_knn_graph(generate_clustered_vectors(1001), 10)
    partition_ids = balanced_partition(graph, 4, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {62, 63}
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.7


def test_router_trained_on_sample_indexes_all_vectors_and_probes_few_partitions(spark):
    vectors = dict(enumerate(generate_clustered_vectors(6000).tolist()))
    vectors_df = table(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = LearnedIndex.build(vectors_df, sample_rows=2000)
    probes = index.probes_for(0.96)
    assert index.sizes.sum() == 6000 and probes <= len(index.sizes) / 4
    assert (
        recall(
            index.search(vectors_df.filter("vec_id % 50 = 0"), 10, probes),
            vectors,
            range(0, 6000, 50),
        )
        >= 0.9
    )


def test_recall_on_sample_data(spark, sample_dir):
    vectors = dict(
        queries.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        recall(queries.embedding_neighbors(spark, sample_dir), vectors, query_ids)
        >= 0.9
    )


def test_duplicate_vectors_are_split_across_blocks_and_ties_break_by_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "MAX_BLOCK_ROWS", 16)
    vectors = {n: [1e4, 1.0] if n % 3 else [float(n + 1), 2.0] for n in range(900)}
    vectors_df = table(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = LearnedIndex.build(vectors_df)
    assert index.blocks.selectExpr("max(cardinality(ids))").first()[0] < 40
    assert (
        recall(
            index.search(vectors_df.filter("vec_id IN (1, 800)"), 10, 1),
            vectors,
            [1, 800],
        )
        == 1
    )


def test_search_is_unaffected_by_save_load_and_query_block_size(
    spark, monkeypatch, tmp_path
):
    vectors_df = table(
        spark, list(enumerate(generate_clustered_vectors(600).tolist())), VECTOR_SCHEMA
    )
    index = LearnedIndex.build(vectors_df)
    expected = sorted(index.search(vectors_df, 10, 2).collect())
    index.save(str(tmp_path / "index"))
    monkeypatch.setattr(neighbors, "QUERIES_PER_BLOCK", 16)
    assert (
        sorted(
            LearnedIndex.load(spark, str(tmp_path / "index"))
            .search(vectors_df, 10, 2)
            .collect()
        )
        == expected
    )


def test_search_probes_more_partitions_when_candidates_are_insufficient(spark):
    vectors_df = table(
        spark, list(enumerate(generate_clustered_vectors(600).tolist())), VECTOR_SCHEMA
    )
    assert (
        LearnedIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 0"), 400, 1)
        .count()
        == 400
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_vectors = {
        0: [1, 0],
        1: [1, 0],
        2: [0, 2],
        3: [0, -2],
        -(2**40): [2.0**120, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [np.nan, 1],
        [-np.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1, 1]),
        (1, [1, 0]),
        (2, [5, 5]),
    ]
    rows = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    results = nearest_neighbors(rows, rows).collect()
    assert len(results) == 20 and {
        row[:3]: row.score for row in results
    } == brute_force_neighbors(valid_vectors, valid_vectors)


def test_result_is_empty_without_vectors_queries_or_candidates(spark):
    single_row_df = table(spark, [(0, [1.0])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        result_df = nearest_neighbors(vectors_df, queries_df)
        assert (
            result_df.columns
            == ["query_id", "rank", "vec_id", "score", "probes", "trial_recall"]
            and result_df.isEmpty()
        )
