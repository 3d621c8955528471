"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance.

Fingerprints are indexed in BK-trees. On random fingerprints a search prunes only a constant fraction of the nodes,
so they are first bucketed by key. With the 64 bits split into bands, two fingerprints within the radius differ in at
most that many bands, and each choice of that many bands to mask out gives a key (Manku et al., "Detecting
near-duplicates for web crawling", 2007). There is one tree per key, and a shard holds the trees of many keys. No match
is missed, regardless of the number of bands.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce
from xxhash import xxh64_intdigest

from tillhouse.functions import named
from tillhouse.llm.bk_trees import BkForest
from tillhouse.llm.documents import (
    DOC_ID,
    UTF8_TEXT,
    deduplicate_by_id,
    exclude_documents,
)
from tillhouse.llm.tasks import map_rows
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 60_000

NODES_PER_TREE = 512
NODES_PER_SHARD = 2048
MAX_MATCHING_BANDS = 4

# Each node takes 16 bytes, so this caps the total size of broadcast trees at 8 MB.
MAX_BROADCAST_NODES = 500_000
TREE_SCHEMA = "shard LONG, tree_part LONG, roots BINARY, nodes BINARY, edges BINARY"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    nodes_per_shard: int = NODES_PER_SHARD,
) -> DataFrame:
    """Return one row per document with ``doc_id``, its hex ``fingerprint``, and ``component_id``.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest id
    in the connected component. Texts are never truncated. A null or blank text has fingerprint zero and is matched
    normally. Ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty
    result. Fingerprints are deduplicated before the search. ``nodes_per_shard`` affects only how work is partitioned.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {FINGERPRINT_BITS - 1}"
        )
    texts = deduplicate_by_id(docs.select("doc_id", "text")).selectExpr(
        DOC_ID, UTF8_TEXT
    )
    doc_fingerprints = materialize(
        map_rows(
            texts,
            partial(_fingerprint_rows, shingle_words),
            "doc_id LONG, fingerprint LONG",
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(*named(first_id="min(doc_id)"))
    )

    members = _with_component(
        distinct_fingerprints,
        cluster_fingerprints(distinct_fingerprints, max_distance, nodes_per_shard),
    )
    component_ids = members.groupBy("component").agg(
        *named(component_id="min(first_id)")
    )
    return skew_join(
        doc_fingerprints, skew_join(members, component_ids, "component"), "fingerprint"
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    return exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id <> component_id"
        ),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed integer. A bit is set if over half the shingle hashes have it set.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    shingle_count = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, shingle_count, SHINGLES_PER_BATCH):
        batch = np.fromiter(
            hashes, "<u8", min(SHINGLES_PER_BATCH, shingle_count - start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, nodes_per_shard: int = NODES_PER_SHARD
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the smallest member of its ``component``, omitting that member's own row.

    Near duplicates can skew a shard. Oversized shards are split into parts, and each part first searches only its own
    trees. This connects most duplicates, and already connected fingerprints need no further edge, so only those
    outside their key's largest component are then searched against the trees of all parts.

    The trees are broadcast if they are small enough, and otherwise shuffled only to the tasks that search them.
    """
    count = fingerprints.count()
    masks = band_masks(count, radius)
    node_count = count * len(masks)
    key_exprs = ", ".join(f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks)
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(array({key_exprs})) AS key"
    )
    parts = _split_shards(
        bucketed.selectExpr(
            "*", f"pmod(key, {node_count // nodes_per_shard + 1}) AS shard"
        ),
        2 * nodes_per_shard,
    )
    trees = map_rows(parts.drop("parts"), _build_forests, TREE_SCHEMA)
    trees = (
        broadcast(trees) if node_count <= MAX_BROADCAST_NODES else trees.hint("merge")
    )

    def find_edges(queries: DataFrame) -> DataFrame:
        joined = queries.repartition("shard", "tree_part").join(
            trees, ["shard", "tree_part"]
        )
        joined = joined.select("keys", "fingerprints", "roots", "nodes", "edges")
        return map_rows(
            joined, partial(_search_forests, radius), "fingerprint LONG, component LONG"
        )

    components = _compute_components(
        find_edges(parts.withColumnRenamed("part", "tree_part"))
    )
    skewed_parts = parts.filter("parts > 1")
    if skewed_parts.isEmpty():
        return components
    tree_parts = skewed_parts.selectExpr("shard", "part AS tree_part")
    queries = skew_join(
        _split_shards(
            _find_minority_fingerprints(skewed_parts, components), 2 * nodes_per_shard
        ),
        tree_parts,
        "shard",
    )
    return _compute_components(components.union(find_edges(queries)))


def band_masks(count: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    Uses the fewest masks that keep the trees small for ``count`` uniformly distributed fingerprints.
    """
    matching_bands, max_matching_bands = 1, min(
        MAX_MATCHING_BANDS, FINGERPRINT_BITS - radius
    )
    while (
        matching_bands < max_matching_bands
        and count
        > NODES_PER_TREE
        << FINGERPRINT_BITS * matching_bands // (radius + matching_bands)
    ):
        matching_bands += 1
    band_count = radius + matching_bands
    bands = [
        sum(1 << bit for bit in range(band, FINGERPRINT_BITS, band_count))
        for band in range(band_count)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(bands, matching_bands)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _split_shards(bucketed: DataFrame, nodes_per_part: int) -> DataFrame:
    """Collect ``keys`` and ``fingerprints`` per ``shard``, splitting oversized shards into ``parts`` to limit row size."""
    oversized_shards = (
        bucketed.groupBy("shard")
        .agg(*named(parts=f"ceil(count(*) / {nodes_per_part})"))
        .filter("parts > 1")
    )
    return materialize(
        bucketed.join(materialize(oversized_shards), "shard", "left")
        .groupBy(
            "shard",
            "parts",
            *named(part="pmod(xxhash64(fingerprint, key), coalesce(parts, 1))"),
        )
        .agg(*named(entries="sort_array(collect_list(struct(key, fingerprint)))"))
        .selectExpr(
            "shard",
            "part",
            "parts",
            "entries.key AS keys",
            "entries.fingerprint AS fingerprints",
        )
    )


def _find_minority_fingerprints(parts: DataFrame, components: DataFrame) -> DataFrame:
    """Return the bucketed fingerprints that are not in the largest component for their key."""
    bucketed = parts.selectExpr(
        "shard", "inline(arrays_zip(keys, fingerprints)) AS (key, fingerprint)"
    )
    members = _with_component(bucketed, components)
    component_sizes = members.groupBy("key", "component").count()
    largest_components = component_sizes.groupBy("key").agg(
        *named(largest="max(struct(count, component)).component")
    )
    return materialize(
        skew_join(
            members, largest_components, "key", "left_semi", "component <> largest"
        )
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.distinct(), *edges.columns).withColumnRenamed(
        "node", "fingerprint"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _fingerprint_rows(shingle_words: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((doc_id, fingerprint(text, shingle_words)) for doc_id, text in rows)


def _build_forests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for shard, part, keys, fingerprints in rows:
        forest = BkForest.build(
            np.array(keys, np.int64), np.array(fingerprints, np.int64)
        )
        yield shard, part, *(array.tobytes() for array in forest)


def _search_forests(radius: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Search each forest, merging matches incrementally, and emit only edges to each component's smallest fingerprint."""
    for keys, queries, *buffers in rows:
        forest = BkForest(*(np.frombuffer(buffer, np.int64) for buffer in buffers))
        queries = np.array(queries, np.int64)
        values, inverse = np.unique(
            np.concatenate([queries, forest.fingerprints]), return_inverse=True
        )
        roots = np.arange(len(values))
        for query_indices, node_indices in forest.search(
            np.array(keys, np.int64), queries, radius
        ):
            roots = _union_pairs(
                roots, inverse[query_indices], inverse[len(queries) + node_indices]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        yield from zip(values[non_roots].tolist(), values[roots[non_roots]].tolist())


def _union_pairs(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with vectorized union-find and return each item's root, the smallest index in its set."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents
