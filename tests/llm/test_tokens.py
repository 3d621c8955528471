"""Tests for incremental token counts and token matrices, validated against an independent tokenizer library."""

from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import index_by_key
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries, token_counts
from tillhouse.llm.token_counts import apply_edits, count_tokens
from tillhouse.llm.token_matrices import (
    as_matrices,
    best_fit_decreasing,
    write_token_matrices,
)
from tillhouse.llm.token_trees import TokenTree
from tillhouse.llm.vocabularies import byte_tokenizer, resolve_tokenizer_path

RANKS_PATH = resolve_tokenizer_path("byte_bpe_50k.tiktoken").removeprefix("file://")
TOKENIZER = byte_tokenizer(Path(RANKS_PATH).read_text())
REFERENCE_TOKENIZER = Tokenizer.from_file(
    resolve_tokenizer_path("byte_bpe_50k.json").removeprefix("file://")
)
REFERENCE_TOKENIZER.encode_special_tokens = True

EDIT_SCHEMA = "doc_id LONG, revision INT, start INT, deleted INT, inserted STRING"
TEXT_STRATEGY = st.lists(
    st.sampled_from([*"ab s1'.,-  \n\n\t\xa0é日。😀", "'ll", "'re", " the", "ing"]),
    max_size=40,
).map("".join)


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def extract_segments(sequences) -> list[tuple]:
    """Return (doc_id, start, ids) for every segment, validating each row's position IDs and padding."""
    segments = []
    for row, ids, positions in zip(sequences.to_pylist(), *as_matrices(sequences)):
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["tokens"]
        assert (ids[row["tokens"] :] == 50256).all() and not positions[
            row["tokens"] :
        ].any()
        bounds = pairwise(row["cu_seqlens"])
        for doc_id, start, (low, high) in zip(
            row["doc_ids"], row["doc_starts"], bounds, strict=True
        ):
            assert positions[low:high].tolist() == list(range(high - low))
            segments.append((doc_id, start, tuple(ids[low:high].tolist())))
    return segments


@settings(deadline=None, database=None, max_examples=500)
@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 70), st.integers(0, 20), TEXT_STRATEGY), max_size=8
    ),
    st.integers(1, 6),
)
def test_token_tree_count_matches_full_tokenization_after_each_edit(
    text, edits, leaf_chars
):
    tree = TokenTree(text, TOKENIZER.count, leaf_chars=leaf_chars)
    assert tree.tokens == len(reference_token_ids(text))
    for start, deleted, inserted in edits:
        tree = TokenTree(text, TOKENIZER.count, tree.stored(), leaf_chars)
        tree.edit(start, deleted, inserted)
        text = text[:start] + inserted + text[start + deleted :]
        assert (tree.text, tree.tokens) == (text, len(reference_token_ids(text)))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY | st.text(), min_size=1, max_size=4))
def test_batch_word_lookup_matches_full_text_encoding(texts):
    encoded = TOKENIZER.encode_batch([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(TOKENIZER.encode, texts))


def test_encodes_very_long_whitespace_run():
    text = "a" + " " * 1_100_000 + "b"
    assert TOKENIZER.encode(text) == reference_token_ids("a") + reference_token_ids(
        " "
    ) * 1_099_999 + reference_token_ids(" b")


def test_token_counts_for_edge_case_rows_and_edits(spark, odd_docs):
    edits = [
        (1, 0, 9, 9, "from nothing"),
        (2**62, 0, 400_000, 3, "x y"),
        (2, 0, -4, -1, None),
        (3, 0, 0, None, None),
    ]
    edits += [
        (4, 2, 0, 1, "D"),
        (4, 1, 3, 0, " more"),
        (4, 1, 3, 0, " more"),
        (4, 1, 3, 0, " other"),
    ]
    edits += [
        (None, 0, 0, 1, "x"),
        (5, None, 0, 1, "x"),
        (5, 0, None, 1, "x"),
        (99, 0, 0, 1, "x"),
    ]
    edited_df = apply_edits(
        count_tokens(odd_docs, RANKS_PATH),
        with_conflicting_columns(table(spark, edits, EDIT_SCHEMA)),
        RANKS_PATH,
    )
    expected_texts = EDGE_CASE_TEXTS | {
        1: "from nothing",
        4: "Dne more",
        2**62: LONG_TEXT[:400_000] + "x y" + LONG_TEXT[400_003:],
    }
    assert index_by_key(edited_df, "doc_id", "text", "tokens", "tokens_before") == {
        doc_id: (
            text,
            len(reference_token_ids(text)),
            len(reference_token_ids(EDGE_CASE_TEXTS[doc_id])),
        )
        for doc_id, text in expected_texts.items()
    }
    edit_metrics = index_by_key(edited_df, "doc_id", "edits", "reencoded_chars")
    assert (
        edit_metrics[5] == (0, 0)
        and edit_metrics[4][0] == 2
        and 0 < edit_metrics[2**62][1] < 600
    )


def test_many_edits_to_one_document_apply_in_order_across_calls(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(token_counts, "EDITS_PER_BUNDLE", 16)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edits_df = table(
        spark,
        [(1, revision, 0, 0, f"{revision} ") for revision in range(600)],
        EDIT_SCHEMA,
    )
    counts_df = count_tokens(
        documents(spark, [(1, "end"), (2, "untouched")]), RANKS_PATH
    )
    for predicate in ("revision < 300", "revision >= 300"):
        counts_df = apply_edits(counts_df, edits_df.filter(predicate), RANKS_PATH)
    expected_text = " ".join(map(str, reversed(range(600)))) + " end"
    assert index_by_key(counts_df, "doc_id", "text", "tokens")[1] == (
        expected_text,
        len(reference_token_ids(expected_text)),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max((load for load in loads if load + size <= 16), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    bins = best_fit_decreasing(sizes, 16)
    assert sorted(
        sum(sizes[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )


def test_sample_data_matrices_decode_to_original_texts(spark, sample_dir, sample_texts):
    sequences = queries.token_matrices(spark, sample_dir).toArrow()
    tokens_by_doc = defaultdict(list)
    for doc_id, _, segment_tokens in sorted(extract_segments(sequences)):
        tokens_by_doc[doc_id] += segment_tokens
    assert {
        doc_id: REFERENCE_TOKENIZER.decode(ids[:-1])
        for doc_id, ids in tokens_by_doc.items()
    } == sample_texts
    assert (
        len(sequences["sequence_id"].unique())
        == len(sequences)
        < 1.01 * sum(map(len, tokens_by_doc.values())) / 2048
    )


def test_edge_case_matrices_split_only_oversized_documents(odd_docs, tmp_path):
    write_token_matrices(odd_docs, str(tmp_path / "matrices"), RANKS_PATH, width=64)
    tokenized_docs = [
        (doc_id, (*reference_token_ids(text), 50256))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert Counter(extract_segments(pq.read_table(tmp_path / "matrices"))) == Counter(
        expected
    )


def test_empty_input(spark, no_docs, tmp_path):
    assert apply_edits(
        count_tokens(no_docs, RANKS_PATH), table(spark, [], EDIT_SCHEMA), RANKS_PATH
    ).isEmpty()
    assert write_token_matrices(
        no_docs, str(tmp_path / "matrices"), RANKS_PATH
    ).isEmpty()
