"""Exact deduplication using a sharded cuckoo-filter index of live document digests.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space. The filter has no
false negatives, so only documents whose digest hits it are grouped by digest and compared by content.

Null text is treated as empty, ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty input
produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import literal, named
from tillhouse.llm import saving
from tillhouse.llm.cuckoo import CuckooFilter, LiveDigests
from tillhouse.llm.documents import (
    DOC_ID,
    deduplicate_by_id,
    split_by_id_bitmap,
    exclude_documents,
)
from tillhouse.llm.tasks import chunk_by_size, map_batches, map_rows
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

DIGESTS_PER_SHARD = 1024
MAX_SHARD_GROWTH = 4
DIGESTS_PER_CHUNK = 500_000

# A single space is already normalized, and skipping it makes the replacement much faster.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
NORMALIZED_CONTENT = (
    f"regexp_replace(coalesce(text, ''), {literal(IRREGULAR_WHITESPACE_PATTERN)}, ' ')"
)
DIGEST = f"unhex(sha2({NORMALIZED_CONTENT}, 256)) AS digest"

SHARD_SCHEMA = (
    "shard LONG, fingerprints BINARY, digests BINARY, counts BINARY, hits ARRAY<BINARY>"
)
CHANGE_SCHEMA = "digest BINARY, change LONG"


@dataclass(frozen=True)
class DigestIndex:
    """Index of live document digests, with one row of ``shards`` per cuckoo filter.

    The index is immutable: ``insert`` and ``delete`` return a new one. Both take a DataFrame with a ``digest`` column,
    as produced by ``compute_digests``.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int = 0) -> "DigestIndex":
        """Create an empty index. It grows on demand, and setting ``expected_documents`` reduces resharding."""
        return cls(
            spark.createDataFrame([], SHARD_SCHEMA).limit(0),
            expected_documents // DIGESTS_PER_SHARD + 1,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by ``save``."""
        shards, arrays = saving.load(spark, path)
        return cls(shards, int(arrays["shard_count"]))

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        saving.save(path, self.shards, shard_count=self.shard_count)

    def size(self) -> int:
        """Return the number of distinct live digests."""
        return self.shards.selectExpr("coalesce(sum(length(counts)) DIV 8, 0)").first()[
            0
        ]

    def insert(self, digests: DataFrame) -> "DigestIndex":
        """Return a new index with each digest's document count incremented once per input row.

        A filter doubles in capacity when it overflows. The index is resharded before shards exceed ``MAX_SHARD_GROWTH``
        times their target size, so the data per task stays small as the corpus grows.
        """
        expected_size = self.size() + digests.count()
        has_capacity = (
            expected_size <= MAX_SHARD_GROWTH * DIGESTS_PER_SHARD * self.shard_count
        )
        return (self if has_capacity else self._resharded(expected_size))._changed(
            _compute_count_deltas(digests, 1)
        )

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Return a new index with each digest's document count decremented once per row. Unknown digests are ignored."""
        return self._changed(_compute_count_deltas(digests, -1))

    def hits(self) -> DataFrame:
        """Return the distinct digests that hit a filter in the last insert: all duplicates and a few false positives."""
        return self.shards.selectExpr("explode(hits) AS digest")

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return the distinct input digests that may be in the index, reading only its fingerprints."""
        rows = self._beside(
            self.shards.select("shard", "fingerprints"),
            digests.select("digest").distinct(),
        )
        return map_rows(rows, _probe_shards, "digest BINARY")

    def _resharded(self, expected_documents: int) -> "DigestIndex":
        digest_counts = map_rows(
            self.shards.select("fingerprints", "digests", "counts"),
            _iter_stored_keys,
            CHANGE_SCHEMA,
        )
        return DigestIndex.empty(self.shards.sparkSession, expected_documents)._changed(
            digest_counts
        )

    def _changed(self, changes: DataFrame) -> "DigestIndex":
        rows = self._beside(self.shards.drop("hits"), changes)
        return DigestIndex(
            materialize(map_rows(rows, _update_shards, SHARD_SCHEMA)), self.shard_count
        )

    def _beside(self, shards: DataFrame, requests: DataFrame) -> DataFrame:
        """Co-locate each shard with its requests. The shard's row has a null digest, so it sorts first."""
        requests = requests.selectExpr(
            f"pmod(xxhash64(digest), {self.shard_count}) AS shard", "*"
        )
        rows = shards.unionByName(requests, allowMissingColumns=True)
        return rows.repartition("shard").sortWithinPartitions("shard", "digest")


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``digest``, the SHA-256 of the whitespace-normalized text."""
    return docs.selectExpr(DOC_ID, DIGEST)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The smallest id in each duplicate group is kept. Groups can be arbitrarily large: duplicates are pre-aggregated
    before the index lookup and before the shuffle by content, then joined back with a skew join.
    """
    docs = deduplicate_by_id(docs.selectExpr(DOC_ID, "text"))
    digests = materialize(compute_digests(docs))
    index = DigestIndex.empty(docs.sparkSession, digests.count()).insert(digests)
    candidates = _get_candidate_contents(docs, digests, index.hits())
    groups = candidates.groupBy("digest", "content").agg(
        *named(keep_id="min(doc_id)", group_size="count(*)")
    )
    groups = groups.withColumnRenamed("content", "group_content")
    verified = skew_join(candidates, groups, "digest", where="content = group_content")
    return digests.join(
        verified.select("doc_id", "keep_id", "group_size"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all their columns."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_known(new_docs: DataFrame, index: DigestIndex, corpus: DataFrame) -> DataFrame:
    """Drop new documents whose text already exists in ``corpus``. ``index`` must hold the digests of that corpus."""
    docs = deduplicate_by_id(new_docs.selectExpr(DOC_ID, "text"))
    digests = materialize(compute_digests(docs))
    hits = materialize(index.probe(digests))
    known_contents = (
        corpus.selectExpr(DIGEST, f"{NORMALIZED_CONTENT} AS known")
        .join(hits, "digest", "left_semi")
        .distinct()
    )
    return exclude_documents(
        new_docs,
        skew_join(
            _get_candidate_contents(docs, digests, hits),
            known_contents,
            "digest",
            "left_semi",
            "content = known",
        ),
    )


def _get_candidate_contents(
    docs: DataFrame, digests: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``digest`` and normalized ``content`` for documents whose digest is in ``hits``."""
    candidates = materialize(skew_join(digests, hits, "digest", "left_semi"))
    prefiltered_docs, _ = split_by_id_bitmap(docs, candidates)
    return materialize(
        prefiltered_docs.join(candidates, "doc_id").selectExpr(
            "doc_id", "digest", f"{NORMALIZED_CONTENT} AS content"
        )
    )


def _compute_count_deltas(digests: DataFrame, sign: int) -> DataFrame:
    """Compute the ``change`` in each digest's count, pre-aggregating within each task before the shuffle."""
    partial_counts = map_batches(
        digests.select("digest"), _count_digests, CHANGE_SCHEMA
    )
    return partial_counts.selectExpr("digest", f"{sign} * change AS change")


def _count_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_size(batches, len, DIGESTS_PER_CHUNK):
        counts = pa.Table.from_batches(chunk).column("digest").value_counts()
        yield pa.record_batch(counts.flatten(), ["digest", "change"])


def _iter_stored_keys(shards: Iterator[tuple]) -> Iterator[tuple]:
    return (entry for state in shards for entry in LiveDigests.restore(*state))


def _update_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
    for shard_id, shard_rows in groupby(rows, itemgetter(0)):
        shard, hits = LiveDigests(), set()
        for _, *state, digest, delta in shard_rows:
            if digest is None:
                shard = LiveDigests.restore(*state)
            elif delta < 0:
                shard.delete(digest, -delta)
            elif shard.insert(digest, delta):
                hits.add(digest)
        yield shard_id, *shard.stored(), sorted(hits)


def _probe_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, shard_rows in groupby(rows, itemgetter(0)):
        cuckoo_filter = None
        for _, fingerprints, digest in shard_rows:
            if digest is None:
                cuckoo_filter = CuckooFilter(fingerprints)
            elif cuckoo_filter and cuckoo_filter.matches(digest):
                yield (digest,)
