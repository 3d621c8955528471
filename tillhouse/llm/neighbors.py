"""Approximate nearest neighbor search by Euclidean distance, using a learned partitioning of the vectors.

A router assigns each vector to its most probable index partition (``part``). Each query probes several of its most
probable partitions, and the vectors in them are ranked by exact distance.

Inputs have ``vec_id`` and ``embedding`` columns. A vector is skipped if it is null, all zeros, has a null or non-finite
component, or does not have the most common dimension among indexed vectors. Ids are handled as in
``deduplicate_by_id``, ties go to the smaller id, other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import named
from tillhouse.llm import saving
from tillhouse.llm.documents import deduplicate_by_id
from tillhouse.llm.routing import Router
from tillhouse.llm.tasks import chunk_by_size, map_batches
from tillhouse.sources.scratch import materialize

VALUES_PER_BLOCK = 1 << 17
MAX_BLOCK_ROWS = 4096
BLOCKS_PER_TILE = 16
QUERIES_PER_BLOCK = 512
CALIBRATION_QUERIES = 512
CANDIDATES_PER_MERGE = 500_000

IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
)
CANDIDATE_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE, part LONG"


@dataclass(frozen=True)
class LearnedIndex:
    """Vector index that stores each partition in ``blocks`` of bounded size, so a skewed partition spans many tasks.

    ``sizes`` holds the vector count per partition. ``recall[n]`` is the recall of held-out calibration queries when
    probing their ``n + 1`` most probable partitions, measured against brute-force ground truth.
    """

    router: Router
    blocks: DataFrame
    sizes: np.ndarray
    recall: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int = 10, sample_rows: int = 16_384, seed: int = 0
    ) -> "LearnedIndex | None":
        """Fit a router on at most ``sample_rows`` vectors, then index all valid vectors. Return None if there are none."""
        vectors = _filter_valid_vectors(vectors)
        dimensions = vectors.selectExpr("mode(cardinality(embedding), true)").first()[0]
        if dimensions is None:
            return None
        vectors = vectors.filter(f"cardinality(embedding) = {dimensions}")
        sampled = (
            vectors.selectExpr("*", f"xxhash64(vec_id, {seed}L) AS draw")
            .orderBy("draw")
            .limit(sample_rows)
        )
        sampled = sampled.toArrow().sort_by("draw")
        ids = sampled["vec_id"].to_numpy()
        sample_matrix = _to_matrix(
            sampled["embedding"].combine_chunks().flatten(), len(sampled)
        )
        holdout_size = min(CALIBRATION_QUERIES, len(sample_matrix) // 5)
        router = Router.fit(sample_matrix[holdout_size:], seed)

        assigned_vectors = map_batches(
            vectors,
            partial(_assign_parts, router),
            f"{vectors.schema.toNullable().toDDL()}, part LONG",
        )
        sizes = _collect_part_sizes(assigned_vectors, router.part_count)
        blocks = materialize(
            _group_into_blocks(assigned_vectors, _block_count(sizes, dimensions))
        )

        exact_candidates = map_batches(
            blocks,
            partial(_scan_blocks, ids[:holdout_size], sample_matrix[:holdout_size], k),
            CANDIDATE_SCHEMA,
        )
        part_ranks = dict(
            zip(
                ids.tolist(),
                np.argsort(router.ranked_parts(sample_matrix[:holdout_size]), axis=1),
            )
        )
        hit_ranks = [
            part_ranks[row.query_id][row.part]
            for row in _rank_top_k(exact_candidates, k).collect()
        ] or [len(sizes) - 1]
        return cls(
            router,
            blocks,
            sizes,
            np.bincount(hit_ranks, minlength=len(sizes)).cumsum() / len(hit_ranks),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LearnedIndex":
        """Load an index written by ``save``."""
        blocks, arrays = saving.load(spark, path)
        router = Router(arrays["center"], float(arrays["scale"]), arrays["layers"])
        return cls(router, blocks, arrays["sizes"], arrays["recall"])

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        saving.save(
            path, self.blocks, sizes=self.sizes, recall=self.recall, **vars(self.router)
        )

    def probes_for(self, target_recall: float) -> int:
        """Return the minimum number of probes that reached ``target_recall`` on the calibration queries."""
        return int(np.searchsorted(self.recall, target_recall)) + 1

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbors: ``query_id``, 1-based ``rank``, ``vec_id`` and distance ``score``.

        A query never matches its own id. More than ``probes`` partitions are searched if those hold too few vectors.
        """
        dimensions = len(self.router.center)
        queries = _filter_valid_vectors(queries).filter(
            f"cardinality(embedding) = {dimensions}"
        )
        route = partial(_route_queries, self.router, self.sizes, probes, k)
        routed = map_batches(
            queries, route, f"{queries.schema.toNullable().toDDL()}, part LONG"
        )
        # The join replicates a partition's vectors for each query block, so use as few query blocks as possible.
        query_blocks = _group_into_blocks(
            routed,
            _lookup_by_part(
                _collect_part_sizes(routed, len(self.sizes)) // QUERIES_PER_BLOCK + 1
            ),
        ).selectExpr(
            "part",
            f"explode(sequence(0, ({_block_count(self.sizes, dimensions)} - 1) DIV {BLOCKS_PER_TILE})) AS tile",
            "ids AS query_ids",
            "values AS query_values",
        )
        block_pairs = query_blocks.join(
            self.blocks.selectExpr("*", f"block DIV {BLOCKS_PER_TILE} AS tile"),
            ["part", "tile"],
        )
        candidates = map_batches(
            block_pairs, partial(_rerank_candidates, k), CANDIDATE_SCHEMA
        )
        return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    sample_rows: int = 16_384,
) -> DataFrame:
    """Index the vectors and search enough partitions per query to reach ``target_recall``.

    Return the columns of ``LearnedIndex.search``, plus the number of ``probes`` and its calibrated ``trial_recall``.
    """
    index = LearnedIndex.build(vectors, k, sample_rows)
    if index is None:
        schema = "query_id LONG, rank INT, vec_id LONG, score DOUBLE, probes INT, trial_recall DOUBLE"
        return vectors.sparkSession.createDataFrame([], schema)
    probes = index.probes_for(target_recall)
    metric_exprs = f"{probes} AS probes", f"{index.recall[probes - 1]}D AS trial_recall"
    return index.search(queries, k, probes).selectExpr("*", *metric_exprs)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
    )
    return deduplicate_by_id(typed, "vec_id", ["embedding"]).filter(IS_VALID_EMBEDDING)


def _block_count(sizes: np.ndarray, dimensions: int) -> str:
    """Return a SQL expression for the number of blocks in a row's ``part``."""
    rows_per_block = min(ceil(VALUES_PER_BLOCK / dimensions), MAX_BLOCK_ROWS)
    return _lookup_by_part(sizes // rows_per_block + 1)


def _lookup_by_part(values: np.ndarray) -> str:
    return f"array({', '.join(map(str, values))})[int(part)]"


def _collect_part_sizes(assigned_vectors: DataFrame, part_count: int) -> np.ndarray:
    counts = dict(assigned_vectors.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(part_count)])


def _group_into_blocks(assigned_vectors: DataFrame, block_count_expr: str) -> DataFrame:
    return (
        assigned_vectors.groupBy(
            "part", *named(block=f"pmod(xxhash64(vec_id), {block_count_expr})")
        )
        .agg(*named(members="collect_list(struct(vec_id, embedding))"))
        .selectExpr(
            "part",
            "block",
            "members.vec_id AS ids",
            "flatten(members.embedding) AS values",
        )
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return candidates.selectExpr("*", rank_expr).filter(f"rank <= {k}")


def _to_matrix(values: pa.Array, rows: int) -> np.ndarray:
    return values.to_numpy().astype(np.float64).reshape(rows, -1)


def _assign_parts(
    router: Router, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "part",
            pa.array(
                router.part_of(_to_matrix(batch["embedding"].flatten(), len(batch)))
            ),
        )


def _route_queries(
    router: Router,
    sizes: np.ndarray,
    probes: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
):
    for batch in batches:
        for start in range(0, len(batch), QUERIES_PER_BLOCK):
            chunk = batch.slice(start, QUERIES_PER_BLOCK)
            ranked_parts = router.ranked_parts(
                _to_matrix(chunk["embedding"].flatten(), len(chunk))
            )
            ranked_sizes = sizes[ranked_parts]
            should_probe = (np.arange(len(sizes)) < probes) | (
                ranked_sizes.cumsum(axis=1) - ranked_sizes <= k
            )
            query_indices, part_ranks = np.nonzero(should_probe & (ranked_sizes > 0))
            yield chunk.take(query_indices).append_column(
                "part", pa.array(ranked_parts[query_indices, part_ranks])
            )


def _scan_blocks(
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
):
    blocks = (block for batch in batches for block in batch.to_struct_array())
    return _merge_candidates(
        (_find_nearest_in_block(query_ids, queries, block, k) for block in blocks), k
    )


def _rerank_candidates(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_candidates(block_pair: pa.StructScalar) -> pa.RecordBatch:
        query_ids = block_pair["query_ids"].values.to_numpy()
        return _find_nearest_in_block(
            query_ids,
            _to_matrix(block_pair["query_values"].values, len(query_ids)),
            block_pair,
            k,
        )

    return _merge_candidates(
        (
            find_candidates(block_pair)
            for batch in batches
            for block_pair in batch.to_struct_array()
        ),
        k,
    )


def _merge_candidates(
    candidates: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    return (
        _top_k_in_batch(pa.concat_batches(chunk), k)
        for chunk in chunk_by_size(candidates, len, CANDIDATES_PER_MERGE)
    )


def _top_k_in_batch(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ordered = candidates.sort_by(
        [(column, "ascending") for column in ("query_id", "score", "vec_id")]
    )
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(ordered)) - np.searchsorted(query_ids, query_ids) < k
    )


def _find_nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, block: pa.StructScalar, k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest neighbors within a block.

    A matrix product computes all squared distances up to floating-point error. Distances that could be in the top
    ``k`` given that error are then recomputed from element-wise differences.
    """
    ids = block["ids"].values.to_numpy()
    vectors = _to_matrix(block["values"].values, len(ids))
    sq_norm_sums = np.square(queries).sum(axis=1)[:, None] + np.square(vectors).sum(
        axis=1
    )
    approx_sq_distances = sq_norm_sums - 2 * queries @ vectors.T
    error_bound = sq_norm_sums * (1e-15 * (vectors.shape[1] + 2))
    kth = min(k, len(ids) - 1)
    threshold = np.partition(approx_sq_distances + error_bound, kth, axis=1)[
        :, kth, None
    ]
    query_indices, vector_indices = np.nonzero(
        ~(approx_sq_distances - error_bound > threshold) & (query_ids[:, None] != ids)
    )

    scores = np.empty(len(vector_indices))
    chunk_size = ceil(8 * VALUES_PER_BLOCK / vectors.shape[1])
    for start in range(0, len(vector_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.sqrt(
            np.square(
                queries[query_indices[chunk]] - vectors[vector_indices[chunk]]
            ).sum(axis=1)
        )
    columns = [
        query_ids[query_indices],
        ids[vector_indices],
        scores,
        np.full(len(vector_indices), block["part"].as_py()),
    ]
    return _top_k_in_batch(
        pa.record_batch(columns, ["query_id", "vec_id", "score", "part"]), k
    )
