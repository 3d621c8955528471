"""Tests for the cuckoo filter index and the exact deduplication built on it."""

import re
from collections import Counter
from hashlib import sha256

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import row_multiset, index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tillhouse.llm import exact_dedup, queries
from tillhouse.llm.cuckoo import LiveDigests
from tillhouse.llm.exact_dedup import (
    DigestIndex,
    compute_digests,
    drop_exact_duplicates,
    drop_known,
    find_exact_duplicates,
)
from tillhouse.plain_sql import load_plain_sql


def digest(number: int) -> bytes:
    return sha256(str(number).encode()).digest()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.sampled_from([-2, -1, 1, 1, 3])), max_size=200
    )
)
def test_shard_counts_match_reference_counter(changes):
    shard, expected = LiveDigests(buckets=1), Counter()
    for number, delta in changes:
        if delta > 0:
            assert shard.insert(digest(number), delta) >= (
                expected[digest(number)] + delta > 1
            )
        else:
            shard.delete(digest(number), -delta)
        expected += Counter({digest(number): delta})
        shard = LiveDigests.restore(*shard.stored())
    assert dict(iter(shard)) == expected
    assert all(shard.filter.matches(key) for key in expected)


def test_filter_resizes_with_no_false_negatives_and_few_false_positives():
    shard = LiveDigests(buckets=1)
    for number in range(7000):
        shard.insert(digest(number))
    assert len(shard.filter.fingerprints) == 8192
    assert all(shard.filter.matches(digest(number)) for number in range(7000))
    false_positives = [
        digest(number)
        for number in range(7000, 107_000)
        if shard.filter.matches(digest(number))
    ]
    assert 0 < len(false_positives) < 30

    shard.delete(false_positives[0])
    assert len(list(shard)) == 7000


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(load_plain_sql()["exact_duplicates"]).fetchall()
    assert row_multiset(queries.exact_duplicates(spark, sample_dir)) == Counter(
        expected
    )


def test_handles_edge_case_rows(odd_docs):
    actual = index_by_key(
        find_exact_duplicates(odd_docs),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )
    duplicate_groups = {
        1: (1, 2, True),
        2: (1, 2, False),
        5: (5, 2, True),
        6: (5, 2, False),
    }
    normalized_texts = {
        doc_id: re.sub(rb"\s+", b" ", (text or "").encode())
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert actual == {
        doc_id: (
            *duplicate_groups.get(doc_id, (doc_id, 1, True)),
            sha256(text).hexdigest(),
        )
        for doc_id, text in normalized_texts.items()
    }
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert index_by_key(deduped_df, "doc_id", "text") == {
        key: text for key, text in EDGE_CASE_TEXTS.items() if key not in (2, 6)
    }


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()


def test_hash_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "DIGEST", "unhex(sha2(left(text, 1), 256)) AS digest"
    )
    docs = documents(spark, list(enumerate(["ab", "ac", "ab", "b"])))
    assert index_by_key(find_exact_duplicates(docs), "doc_id", "keep_id") == {
        0: 0,
        1: 1,
        2: 0,
        3: 3,
    }


def test_handles_skewed_duplicate_group(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    group_sizes = row_multiset(find_exact_duplicates(docs), "group_size", "kept")
    assert group_sizes == {(1, True): 6000, (3000, True): 1, (3000, False): 2999}


def test_digest_stays_indexed_until_last_document_is_deleted(spark):
    corpus = documents(spark, list(enumerate(["once", "twice", "twice", "stays"])))
    incoming_docs = documents(
        spark, list(enumerate(["once", "twice", "stays", "new"], 10))
    )
    index = DigestIndex.empty(spark, 5000).insert(compute_digests(corpus))
    assert set(row_multiset(drop_known(incoming_docs, index, corpus), "text")) == {
        ("new",)
    }

    index = index.delete(
        compute_digests(
            corpus.filter("doc_id < 2").union(incoming_docs.filter("text = 'new'"))
        )
    )
    assert index.probe(compute_digests(incoming_docs)).count() == 2
    assert set(
        row_multiset(
            drop_known(incoming_docs, index, corpus.filter("doc_id >= 2")), "text"
        )
    ) == {("new",), ("once",)}


def test_index_reshards_on_growth_and_preserves_counts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 16)
    docs = spark.range(3000).selectExpr("id AS doc_id", "string(id DIV 2) AS text")
    initial_index = DigestIndex.empty(spark).insert(
        compute_digests(docs.filter("doc_id < 41"))
    )
    resharded_index = initial_index.insert(compute_digests(docs.filter("doc_id >= 41")))
    assert (
        initial_index.shard_count,
        initial_index.size(),
        resharded_index.size(),
    ) == (1, 21, 1500)
    assert (
        resharded_index.shards.selectExpr("max(length(digests)) DIV 32").first()[0]
        <= 4 * 16
    )

    resharded_index.save(str(tmp_path / "index"))
    decremented_index = DigestIndex.load(spark, str(tmp_path / "index")).delete(
        compute_digests(docs.filter("doc_id % 2 = 0"))
    )
    assert decremented_index.probe(compute_digests(docs)).count() == 1500
    assert (
        decremented_index.delete(compute_digests(docs.filter("doc_id % 2 = 1"))).size()
        == 0
    )
