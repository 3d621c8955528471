"""Mix sources to target weights, producing shards that each resemble a uniform random sample of the whole mix.

Each source's documents are shuffled and repeated until they reach its target. That stream is split into blocks of
equal word count, so every source has an exact quota of blocks. A tree of multivariate hypergeometric draws divides
the quotas among the shards just as a global shuffle of the blocks would, and assigns each shard a range of each
source's draws, which a permutation maps to blocks. Documents are then shuffled within each shard.

Size is the number of words delimited by ASCII whitespace, 0 for null text, and a null source is treated as its own
source. Documents are never split. Ids are handled as in ``deduplicate_by_id``, other columns pass through unchanged,
and empty input produces empty output. Results are deterministic for a given ``seed``, regardless of input partitioning.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil, gcd

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import named
from tillhouse.llm.documents import DOC_ID, UTF8_TEXT, deduplicate_by_id
from tillhouse.llm.tasks import repartition_by_group_id, map_rows
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import running_totals
from tillhouse.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The number of sources is capped because the root of the sampling tree holds one quota per source.
MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires fewer than a billion items, so larger mixes use larger blocks.
MAX_BLOCKS = 500_000_000
BOUNDARY_DOCUMENTS = 64
SUBSET_RESOLUTION = 1 << 17


@dataclass(frozen=True)
class MixConfig:
    """Source weights, output size and shard layout of a mix.

    ``weights`` maps sources to weights, with omitted sources defaulting to 0, or is a function that builds that
    mapping from the sources sorted by code point, nulls last. The mix contains ``share`` times the input word count,
    and each document appears at most ``max_repeats`` times.
    """

    weights: Weights
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_words: int = 4096
    blocks_per_shard: int = 256

    def __post_init__(self):
        if (
            min(self.share, self.seed) < 0
            or min(self.max_repeats, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "share and seed must not be negative, and the sizes must be positive"
            )


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``copies``.

    ``copies`` lists the ``shard`` and sort key (``place``) of each occurrence in the mix, and may be empty.
    """
    texts = _deduplicate_documents(docs.select("doc_id", "text", "source")).selectExpr(
        DOC_ID, "string(source)", UTF8_TEXT
    )
    sizes = materialize(
        map_rows(texts, _count_words, "doc_id LONG, source STRING, size LONG")
    )
    sources, source_sizes = _collect_source_totals(sizes)
    weights = mix.weights(sources) if callable(mix.weights) else mix.weights
    targets = compute_capped_targets(
        source_sizes,
        [weights.get(source, 0) for source in sources],
        mix.share,
        mix.max_repeats,
    )
    block_words = max(mix.block_words, ceil(sum(targets) / MAX_BLOCKS))
    quotas = [ceil(target / block_words) for target in targets]

    source_plans = [
        (
            source_no,
            source,
            size,
            float(target),
            target // size if size else 0,
            float(target % (size or 1)),
            quota,
        )
        for source_no, (source, size, target, quota) in enumerate(
            zip(sources, source_sizes, targets, quotas)
        )
    ]
    schema = "source_no INT, source STRING, source_size LONG, target DOUBLE, passes LONG, rest DOUBLE, quota LONG"
    source_plans = materialize(docs.sparkSession.createDataFrame(source_plans, schema))
    doc_repeats = materialize(
        _with_repeats(
            skew_join(sizes, source_plans, "source", nulls_match=True), mix.seed
        )
    )

    # A few documents in the final pass may start past the source's target. Clamp them to its last block.
    block_expr = f"least((pass * source_size + words_before) DIV {block_words}, quota - 1) AS block"
    copies = doc_repeats.filter("repeats > 0").selectExpr(
        "*", "explode(sequence(0, repeats - 1)) AS pass"
    )
    copies = copies.selectExpr(
        "doc_id",
        "source_no",
        block_expr,
        f"xxhash64(doc_id, pass, {mix.seed}L) AS place",
    )
    assignments = skew_join(
        copies,
        _assign_blocks_to_shards(docs.sparkSession, quotas, mix),
        ["source_no", "block"],
    )
    assignments = assignments.groupBy("doc_id").agg(
        *named(copies="sort_array(collect_list(struct(shard, place)))")
    )
    return doc_repeats.join(assignments, "doc_id", "left").selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "coalesce(copies, array()) AS copies",
    )


def mix_sources(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Resample ``docs`` according to ``plan_mix``. Each partition holds whole shards, each shuffled internally."""
    copies = materialize(plan_mix(docs, mix).selectExpr("doc_id", "inline(copies)"))
    rows = (
        _deduplicate_documents(docs)
        .selectExpr(DOC_ID, "struct(*) AS document")
        .join(copies, "doc_id")
    )
    rows = repartition_by_group_id(
        rows, "shard", copies.selectExpr("coalesce(max(shard), 0) + 1").first()[0]
    )
    return rows.sortWithinPartitions("shard", "place", "doc_id").select("document.*")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_repeats: int
) -> list[Fraction]:
    """Allocate word targets by weight, capping each source at ``max_repeats`` passes and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    weights, targets = list(map(Fraction, weights)), [Fraction(0)] * len(sizes)
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    weighted_sources = (source_no for source_no, weight in enumerate(weights) if weight)
    for source_no in sorted(weighted_sources, key=lambda i: sizes[i] / weights[i]):
        targets[source_no] = min(
            remaining_words * weights[source_no] / remaining_weight,
            Fraction(max_repeats * sizes[source_no]),
        )
        remaining_words = remaining_words - targets[source_no]
        remaining_weight = remaining_weight - weights[source_no]
    return targets


def compute_shard_draws(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and count of the shard's draws for each source by traversing the tree from root to leaf.

    Each node is seeded by its shard range, so all shards compute the same splits without coordination.
    """
    total, low, high = int(quotas.sum()), 0, shards
    offsets, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_total = total * middle // shards - total * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_total)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def permute_draws(draws: np.ndarray, quota: int, seed: Sequence[int]) -> np.ndarray:
    """Map draws through a seeded affine permutation of ``range(quota)``, without building a lookup table."""
    step, shift = np.random.default_rng(seed).integers(quota, size=2).tolist()
    while gcd(step, quota) != 1:
        step += 1
    return (draws * step + shift) % quota


def find_closest_subset_sum(sizes: Sequence[int], target: float) -> list[bool]:
    """Return a mask of the sizes whose sum is closest to ``target``, preferring earlier ones. Large targets use rounded sizes."""
    unit = ceil(target / SUBSET_RESOLUTION) or 1
    sizes, target = [round(size / unit) for size in sizes], target / unit
    # reachable[i, s] is true if some subset of sizes[i:] sums to s.
    reachable = np.zeros((len(sizes) + 1, int(2 * target) + 1), bool)
    reachable[-1, 0] = True
    for i, size in reversed(list(enumerate(sizes))):
        reachable[i] = reachable[i + 1]
        reachable[i, size:] |= reachable[i + 1, : len(reachable[i, size:])]
    sums = np.flatnonzero(reachable[0])
    remaining = int(sums[np.abs(sums - target).argmin()])
    selected = []
    for size, suffix_reachable in zip(sizes, reachable[1:]):
        selected.append(size <= remaining and bool(suffix_reachable[remaining - size]))
        remaining -= size * selected[-1]
    return selected


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, order_by=("text", "source"))


def _count_words(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((doc_id, source, len(text.split())) for doc_id, source, text in rows)


def _collect_source_totals(sizes: DataFrame) -> tuple[list[Source], list[int]]:
    totals = (
        sizes.groupBy("source").agg(*named(words="sum(size)")).take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have at most {MAX_SOURCES} sources; group them first"
        )
    totals.sort(key=lambda row: (row.source is None, row.source))
    return [row.source for row in totals], [row.words for row in totals]


def _with_repeats(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``words_before``, a document's word offset in its shuffled source, and ``repeats``, its count in the mix.

    After the full passes, a partial pass selects documents in that order while they fit in the remaining target. The
    few on either side of the cutoff are then reselected by subset sum to get as close to the target as possible.
    """
    hashed_docs = docs.selectExpr("*", f"xxhash64(doc_id, {seed}L) AS draw")
    ordered = running_totals(
        hashed_docs, {"words": "size"}, ["draw", "doc_id"], ["source_no"]
    )
    ordered = materialize(
        ordered.selectExpr("*", "rest > 0 AND words_before + size <= rest AS fits")
    )

    def get_boundary_candidates(condition: str, sort_direction: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY source_no ORDER BY words_before {sort_direction}) AS turn"
        candidates = ordered.filter(f"rest > 0 AND size > 0 AND {condition}")
        return candidates.selectExpr("*", rank_expr).filter(
            f"turn <= {BOUNDARY_DOCUMENTS}"
        )

    boundary_docs = (
        get_boundary_candidates("fits", "DESC")
        .union(get_boundary_candidates("NOT fits", "ASC"))
        .groupBy("source_no")
        .agg(
            *named(
                gap="max(rest - words_before)",
                docs="sort_array(collect_list(struct(draw, doc_id, size)))",
            )
        )
    )
    selections = map_rows(
        boundary_docs.select("gap", "docs.doc_id", "docs.size"),
        _select_boundary_documents,
        "doc_id LONG, is_chosen BOOLEAN",
    )
    return ordered.join(selections, "doc_id", "left").selectExpr(
        "*", "passes + int(coalesce(is_chosen, fits)) AS repeats"
    )


def _select_boundary_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
    return (
        selection
        for gap, doc_ids, sizes in rows
        for selection in zip(doc_ids, find_closest_subset_sum(sizes, gap))
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], mix: MixConfig
) -> DataFrame:
    """Return the ``shard`` assigned to each (``source_no``, ``block``) pair."""
    shards = ceil(sum(quotas) / mix.blocks_per_shard)
    assign_blocks = partial(
        _iter_block_assignments, np.array(quotas, np.int64), shards, mix.seed
    )
    return materialize(
        map_rows(
            spark.range(shards), assign_blocks, "source_no INT, block LONG, shard LONG"
        )
    )


def _iter_block_assignments(
    quotas: np.ndarray, shards: int, seed: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for (shard,) in rows:
        offsets, counts = compute_shard_draws(quotas, shards, shard, seed)
        for source_no in np.flatnonzero(counts).tolist():
            blocks = permute_draws(
                offsets[source_no] + np.arange(counts[source_no]),
                int(quotas[source_no]),
                [seed, source_no],
            )
            yield from ((source_no, block, shard) for block in blocks.tolist())
