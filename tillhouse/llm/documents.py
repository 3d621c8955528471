"""Shared helpers for document tables, which must have an integer ``doc_id`` key and a ``text`` column.

Character-level operators decode invalid UTF-8 bytes as the Unicode replacement character.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT = "make_valid_utf8(coalesce(text, '')) AS text"
UTF8_TEXT = "CAST(coalesce(text, '') AS BINARY) AS text"

BITMAP_WORDS = 1 << 20


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order_by: Sequence[str] = ("text",)
) -> DataFrame:
    """Return one row per id, preserving all columns.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the first by ``order_by``
    is kept, with nulls first and the other columns breaking ties. The ids are shuffled to find duplicates, but full
    rows are shuffled only if ``split_by_id_bitmap`` marks them as candidates.
    """
    rows = rows.filter(f"{key} IS NOT NULL")
    duplicate_ids = (
        rows.select(col(key).alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return rows
    candidates, unique_rows = split_by_id_bitmap(rows, materialize(duplicate_ids), key)
    first_row = min_by(struct("*"), struct(*order_by, to_json(struct("*"))))
    return unique_rows.union(
        materialize(
            candidates.groupBy(key).agg(first_row.alias("first")).select("first.*")
        )
    )


def split_by_id_bitmap(
    docs: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split the documents, without shuffling them, into those whose ``key`` may be in ``ids.doc_id`` and the rest.

    A join with ``ids`` then only needs to shuffle the first group. The split uses a broadcast bitmap of at most
    ``BITMAP_WORDS`` 64-bit words. If the ids would saturate it, every document is returned as a candidate.
    """
    if ids.count() > 64 * BITMAP_WORDS:
        return docs, docs.limit(0)
    word, bit = _bitmap_position(col("doc_id"))
    bitmap = broadcast(ids.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits")))
    word, bit = _bitmap_position(docs[key])
    is_bit_set = (word == bitmap["word"]) & (bit.bitwiseAND(bitmap["bits"]) != 0)
    return docs.join(bitmap, is_bit_set, "left_semi"), docs.join(
        bitmap, is_bit_set, "left_anti"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, deduplicated by id."""
    ids = materialize(excluded.select("doc_id"))
    candidates, unmatched = split_by_id_bitmap(deduplicate_by_id(docs), ids)
    return unmatched.union(
        candidates.join(ids, candidates["doc_id"] == ids["doc_id"], "left_anti")
    )


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    """Return an id's word index and bit mask. Blocks of 64 consecutive ids share a word to keep the bitmap small."""
    block_hash = xxhash64(shiftright(doc_id.cast("long"), 6))
    bit_index = doc_id.bitwiseXOR(shiftright(block_hash, 32)).bitwiseAND(63).cast("int")
    return pmod(block_hash, lit(BITMAP_WORDS)), call_function(
        "shiftleft", lit(1).cast("long"), bit_index
    )
