"""Order-preserving packing of documents into training sequences.

Documents are concatenated into one token stream, and dynamic programming selects the cut points that minimize padding
plus penalties. Cuts are free at document boundaries, cheap at sentence boundaries and more expensive mid-sentence.
"""

from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.functions import integer_array, range_number
from tillhouse.llm.documents import DOC_ID, UTF8_TEXT
from tillhouse.llm.tasks import repartition_by_group_id, chunk_by_size, map_rows
from tillhouse.llm.vocabularies import (
    BYTES_PER_ENCODE_BATCH,
    SentenceTokenizer,
    sentence_tokenizer,
    broadcast_vocabulary,
)
from tillhouse.operators.ordering import running_totals

DOCUMENTS_PER_STRETCH = 1024
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 8
TOKENS_PER_PLAN = 1_000_000

PIECE_SCHEMA = """
    doc_id LONG, start LONG, length LONG, doc_tokens LONG, sequence_id LONG, offset LONG, sequence_length LONG,
    entry_id LONG, ids BINARY
"""


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length, end-of-document token id, and cut penalties measured in padding tokens.

    Sentences longer than ``stride`` tokens may be cut every ``stride`` tokens, so a valid packing always exists.
    """

    max_tokens: int = 2048
    end_id: int = 1
    sentence_cut: int = 16
    forced_cut: int = 64
    stride: int = 64

    def __post_init__(self):
        if (
            min(self.max_tokens, self.stride) < 1
            or min(self.sentence_cut, self.forced_cut) < 0
        ):
            raise ValueError(
                "sizes must be positive, and penalties must not be negative"
            )


class _DocumentEntry(NamedTuple):
    """A tokenized document with its candidate cut points and their penalties. The last cut is the document's end."""

    entry_id: int
    doc_id: int | None
    ids: np.ndarray
    cuts: np.ndarray
    penalties: np.ndarray


def pack_in_order(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    by_id: bool = True,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Each token is in exactly one piece.

    Each text is encoded with a ``tokenizers`` JSON file and followed by ``end_id``, giving ``doc_tokens`` tokens. A
    piece stores ``length`` tokens from ``start`` as little-endian 32-bit ``ids``. It is placed at ``offset`` in sequence
    ``sequence_id``, which has ``sequence_length`` tokens. Sequence ids are increasing but not consecutive.

    Documents are ordered by ``doc_id`` (nulls first), then text, regardless of input partitioning. If ``by_id`` is
    false, the stored row order is used and no shuffle occurs. Contiguous ranges are packed in parallel. Packing is
    optimal within each chunk of about ``TOKENS_PER_PLAN`` tokens, and sequences never span chunks.

    Duplicate rows and rows with null ids are all packed; ``entry_id`` distinguishes them, and skewed ids are spread
    over multiple ranges. A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Other columns are ignored, and empty input returns an empty result.
    """
    rows = docs.selectExpr(DOC_ID, UTF8_TEXT)
    rows = (
        _partition_into_ranges(rows)
        if by_id
        else rows.selectExpr("spark_partition_id() AS stretch", "*")
    )
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    return map_rows(
        rows,
        lambda partition: _pack_partition(
            partition, sentence_tokenizer(vocabulary.value), config
        ),
        PIECE_SCHEMA,
    )


def find_optimal_cuts(
    places: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the ascending cut points from ``places`` that minimize padding plus penalties, always including the last.

    A sequence from ``start`` to ``position`` gives a total cost of ``cost[start] + max_tokens - (position - start)``
    plus the penalty. The best start therefore minimizes ``cost[start] + start`` over a sliding window of ``max_tokens``,
    and a monotonic queue finds it in amortized constant time. Ties go to the later start.
    """
    queue, predecessors = deque([(0, 0)]), {}
    for position, penalty in zip(places, penalties):
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        key, predecessors[position] = queue[0]
        key += max_tokens + penalty
        while queue[-1][0] >= key:
            queue.pop()
        queue.append((key, position))
    cuts = [places[-1]]
    while start := predecessors[cuts[-1]]:
        cuts.append(start)
    return cuts[::-1]


def _partition_into_ranges(rows: DataFrame) -> DataFrame:
    """Sort rows by id and text into similarly sized ranges, numbered by ``stretch``. No range spans partitions."""
    size = max(DOCUMENTS_PER_STRETCH, rows.count() // MAX_RANGES)
    starts, extra_ranges = _compute_range_bounds(rows, size)
    last_range_expr = f"{extra_ranges[None]} + {range_number('doc_id', integer_array(starts), len(starts))}"
    rows = rows.selectExpr(f"{last_range_expr} AS stretch", "*")

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        partitioned = repartition_by_group_id(
            df, "stretch", extra_ranges[None] + len(starts) + 1
        )
        return partitioned.sortWithinPartitions("stretch", "doc_id", "text")

    if not extra_ranges:
        return repartition_and_sort(rows)
    is_skewed = rows["doc_id"].isNull() | rows["doc_id"].isin(
        extra_ranges.keys() - {None}
    )
    rows = (
        rows.filter(~is_skewed)
        .selectExpr("*", "1 AS copies")
        .union(_distribute_skewed_ids(rows.filter(is_skewed), size))
    )
    return (
        repartition_and_sort(rows)
        .selectExpr("*", "explode(sequence(1, copies))")
        .select("stretch", "doc_id", "text")
    )


def _compute_range_bounds(rows: DataFrame, size: int) -> tuple[list[int], Counter]:
    """Return the ids at which ranges start, and the number of extra ranges needed by each id with over ``size`` rows.

    A skewed id appears as a bound once per extra range. Other bounds are sampled by hash, so they are deterministic.
    """
    is_sampled = f"doc_id IS NOT NULL AND pmod(xxhash64(doc_id), {size // SAMPLES_PER_RANGE}) = 0"
    id_counts = (
        rows.groupBy("doc_id")
        .count()
        .filter(f"count > {size} OR {is_sampled}")
        .toArrow()
        .to_pydict()
    )
    extra_ranges = +Counter(
        {
            doc_id: (count - 1) // size
            for doc_id, count in zip(id_counts["doc_id"], id_counts["count"])
        }
    )
    ids = sorted(set(id_counts["doc_id"]) - {None})
    sampled_bounds = ids[
        SAMPLES_PER_RANGE : len(ids) - SAMPLES_PER_RANGE // 2 : SAMPLES_PER_RANGE
    ]
    return (
        sorted(
            sampled_bounds
            + [doc_id for doc_id in extra_ranges.elements() if doc_id is not None]
        ),
        extra_ranges,
    )


def _distribute_skewed_ids(skewed_rows: DataFrame, size: int) -> DataFrame:
    """Spread each id's rows over the ranges ending at its ``stretch``, collapsing duplicates into a ``copies`` count."""
    text_counts = skewed_rows.groupBy("stretch", "doc_id", "text").count()
    exploded = running_totals(
        text_counts, {"rows": "count"}, ["text"], ["doc_id"]
    ).selectExpr(
        "*",
        f"explode(sequence(rows_before DIV {size}, (rows_before + count - 1) DIV {size})) AS step",
    )
    return exploded.selectExpr(
        f"stretch - (rows_total - 1) DIV {size} + step AS stretch",
        "doc_id",
        "text",
        f"least(rows_before + count, (step + 1) * {size}) - greatest(rows_before, step * {size}) AS copies",
    )


def _pack_partition(
    rows: Iterator[tuple], tokenizer: SentenceTokenizer, config: PackingConfig
) -> Iterator[tuple]:
    for range_id, docs in groupby(_tokenize_rows(rows, tokenizer), itemgetter(0)):
        first_sequence_id = range_id << 32
        entries = (
            _build_entry(config, entry_id, *doc)
            for entry_id, (_, *doc) in enumerate(docs, first_sequence_id)
        )
        for chunk in chunk_by_size(
            entries, lambda entry: len(entry.ids) + 64, TOKENS_PER_PLAN
        ):
            starts = np.cumsum([0, *(len(entry.ids) for entry in chunk)])
            candidate_cuts = np.concatenate(
                [entry.cuts + start for entry, start in zip(chunk, starts)]
            )
            penalties = np.concatenate([entry.penalties for entry in chunk])
            ends = find_optimal_cuts(
                candidate_cuts.tolist(), penalties.tolist(), config.max_tokens
            )
            yield from _split_into_pieces(
                chunk, np.diff(ends, prepend=0).tolist(), first_sequence_id
            )
            first_sequence_id += len(ends)


def _tokenize_rows(
    rows: Iterator[tuple], tokenizer: SentenceTokenizer
) -> Iterator[tuple]:
    for batch in chunk_by_size(
        rows, lambda row: len(row[2]) + 64, BYTES_PER_ENCODE_BATCH
    ):
        range_ids, doc_ids, texts = zip(*batch)
        yield from zip(range_ids, doc_ids, *zip(*tokenizer.encode(texts)))


def _build_entry(
    config: PackingConfig,
    entry_id: int,
    doc_id: int | None,
    ids: np.ndarray,
    ends: np.ndarray,
) -> _DocumentEntry:
    # Treat the end-of-document token as part of the last sentence.
    bounds = np.concatenate([[0], ends[ends < len(ids)], [len(ids) + 1]])
    stride = min(config.stride, config.max_tokens)
    cut_counts = (bounds[1:] - bounds[:-1] + stride - 1) // stride
    cut_numbers = np.arange(1, cut_counts.sum() + 1) - np.repeat(
        cut_counts.cumsum() - cut_counts, cut_counts
    )
    sentence_ends = np.repeat(bounds[1:], cut_counts)
    cuts = np.minimum(
        np.repeat(bounds[:-1], cut_counts) + stride * cut_numbers, sentence_ends
    )
    penalties = np.where(cuts == sentence_ends, config.sentence_cut, config.forced_cut)
    penalties[-1] = 0
    return _DocumentEntry(
        entry_id,
        doc_id,
        np.append(ids, np.uint32(config.end_id)).astype("<u4"),
        cuts,
        penalties,
    )


def _split_into_pieces(
    entries: Iterable[_DocumentEntry],
    sequence_lengths: Iterable[int],
    first_sequence_id: int,
) -> Iterator[tuple]:
    sequences = enumerate(sequence_lengths, first_sequence_id)
    offset = sequence_length = 0
    for entry in entries:
        start, doc_tokens = 0, len(entry.ids)
        while start < doc_tokens:
            if offset == sequence_length:
                offset, (sequence_id, sequence_length) = 0, next(sequences)
            length = min(doc_tokens - start, sequence_length - offset)
            ids = entry.ids[start : start + length].tobytes()
            yield entry.doc_id, start, length, doc_tokens, sequence_id, offset, sequence_length, entry.entry_id, ids
            start, offset = start + length, offset + length
