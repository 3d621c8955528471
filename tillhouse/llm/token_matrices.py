"""Pack token ids into fixed-width training matrices using best-fit-decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only if it is longer
than a row, and segments are placed longest first, each in the fullest row with enough remaining capacity.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse.llm.documents import DOC_ID, UTF8_TEXT
from tillhouse.llm.tasks import chunk_by_size, map_rows
from tillhouse.llm.vocabularies import (
    BYTES_PER_ENCODE_BATCH,
    ByteTokenizer,
    byte_tokenizer,
    broadcast_vocabulary,
)

TOKENS_PER_POOL = 8_000_000

ROW_SCHEMA = """
    sequence_id LONG, tokens INT, width INT, input_ids BINARY, position_ids BINARY, cu_seqlens ARRAY<INT>,
    doc_ids ARRAY<LONG>, doc_starts ARRAY<LONG>
"""


class _Segment(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray


def pack_best_fit(docs: DataFrame, ranks_path: str, width: int = 2048) -> DataFrame:
    """Pack documents into sequences of ``width`` ids, one per row, with padding after the first ``tokens`` ids.

    Each document is encoded with a ``.tiktoken`` rank file and followed by an EOS id (the first unused id), which is
    also the padding id. Segment ``n`` of a row spans ``cu_seqlens[n]`` to ``cu_seqlens[n + 1]`` and holds the ids of
    ``doc_ids[n]`` from offset ``doc_starts[n]``. ``position_ids`` reset to 0 for each segment and are 0 in the padding.
    ``position_ids`` and ``input_ids`` are each stored as little-endian uint16 if the values fit, otherwise as uint32.

    Each partition is packed independently in pools of ``TOKENS_PER_POOL`` tokens, so there is no shuffle. Every row is
    packed, including duplicates and rows with a null id. Null or empty text produces only the EOS id. Segments of equal
    length keep their input order, other columns are ignored, and empty input produces empty output.
    """
    if width < 1:
        raise ValueError("width must be positive")
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)
    utf8_docs = docs.selectExpr(DOC_ID, UTF8_TEXT)
    return map_rows(
        utf8_docs,
        lambda rows: _pack(rows, byte_tokenizer(ranks.value), width),
        ROW_SCHEMA,
    )


def write_token_matrices(
    docs: DataFrame, path: str, ranks_path: str, width: int = 2048
) -> DataFrame:
    """Write the output of ``pack_best_fit`` to a new directory, one matrix per Parquet file, and read it back."""
    pack_best_fit(docs, ranks_path, width).write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(ROW_SCHEMA).parquet(path)


def as_matrices(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more packed rows into input id and position id matrices, each of shape (rows, width)."""
    width = rows["width"][0].as_py()
    columns = (rows[name].to_pylist() for name in ("input_ids", "position_ids"))
    return tuple(
        np.frombuffer(b"".join(col), f"<u{len(col[0]) // width}").reshape(-1, width)
        for col in columns
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of indices into ``sizes``, placing each item, largest first, in the tightest bin that fits it."""
    bins, open_bins = [], _OpenBins(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        remaining, items = open_bins.take(sizes[item]) or (capacity, [])
        if not items:
            bins.append(items)
        items.append(item)
        open_bins.put(remaining - sizes[item], items)
    return bins


class _OpenBins:
    """Bins indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, remaining: int, items: list[int]) -> None:
        self._bins[remaining].append(items)
        self._refresh(remaining)

    def take(self, size: int) -> tuple[int, list[int]] | None:
        """Pop the tightest bin that fits ``size``. Return its remaining capacity and items, or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        remaining = node - self._leaves
        items = self._bins[remaining].pop()
        self._refresh(remaining)
        return remaining, items

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _pack(
    rows: Iterator[tuple], tokenizer: ByteTokenizer, width: int
) -> Iterator[tuple]:
    sequence_id = TaskContext.get().partitionId() << 32
    pos_range = np.arange(width, dtype=_select_dtype(width - 1))
    for pool in chunk_by_size(
        _segments(rows, tokenizer, width),
        lambda seg: len(seg.ids) + 64,
        TOKENS_PER_POOL,
    ):
        for segment_indices in best_fit_decreasing(
            [len(seg.ids) for seg in pool], width
        ):
            doc_ids, starts, chunks = map(
                list, zip(*(pool[i] for i in segment_indices))
            )
            ids = np.full(width, tokenizer.end_id, chunks[0].dtype)
            positions = np.zeros_like(pos_range)
            offsets = [0]
            for chunk in chunks:
                span = slice(offsets[-1], offsets[-1] + len(chunk))
                ids[span], positions[span] = chunk, pos_range[: len(chunk)]
                offsets.append(span.stop)
            yield sequence_id, offsets[
                -1
            ], width, ids.tobytes(), positions.tobytes(), offsets, doc_ids, starts
            sequence_id += 1


def _segments(
    rows: Iterator[tuple], tokenizer: ByteTokenizer, width: int
) -> Iterator[_Segment]:
    for batch in chunk_by_size(
        rows, lambda row: len(row[1]) + 64, BYTES_PER_ENCODE_BATCH
    ):
        doc_ids, texts = zip(*batch)
        for doc_id, ids in zip(doc_ids, tokenizer.encode_batch(texts)):
            ids = np.append(ids, np.uint32(tokenizer.end_id)).astype(
                _select_dtype(tokenizer.end_id)
            )
            yield from (
                _Segment(doc_id, start, ids[start : start + width])
                for start in range(0, len(ids), width)
            )


def _select_dtype(max_value: int) -> str:
    return "<u2" if max_value < 1 << 16 else "<u4"
