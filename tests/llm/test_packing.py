"""Tests for order-preserving sequence packing: cuts are optimal and pieces reassemble to the reference token IDs."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm import packing, queries
from tillhouse.llm.packing import PackingConfig, find_optimal_cuts, pack_in_order
from tillhouse.llm.vocabularies import sentence_tokenizer, resolve_tokenizer_path

WORD_TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json").removeprefix(
    "file://"
)
BYTE_TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json").removeprefix(
    "file://"
)
PLAIN = Tokenizer.from_file(WORD_TOKENIZER_PATH)
DEFINITION = Path(WORD_TOKENIZER_PATH).read_text()
FRAGMENTS = [
    *"aJsZ.,!' \n\t\x0b\x1c\x85\xa0éßÉİΣ1😀<́̌",
    "'s",
    "the",
    "<|endoftext|>",
    "<|EndOfText|>",
]


def plain_ids(text: str | None, tokenizer: Tokenizer = PLAIN) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def sort_and_validate_pieces(pieces, max_tokens: int) -> list:
    """Return the pieces sorted by sequence and offset, asserting that they fill each sequence without gaps."""
    pieces, sequence_lengths = sorted(
        pieces, key=lambda piece: (piece.sequence_id, piece.offset)
    ), defaultdict(int)
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(
        piece.sequence_length == sequence_lengths[piece.sequence_id] <= max_tokens
        for piece in pieces
    )
    return pieces


def reassemble_documents(pieces, max_tokens: int) -> list[tuple]:
    tokens_by_entry = defaultdict(list)
    for piece in sort_and_validate_pieces(pieces, max_tokens):
        assert piece.start == len(tokens_by_entry[piece.entry_id, piece.doc_id])
        tokens_by_entry[piece.entry_id, piece.doc_id] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    return [(doc_id, ids) for (_, doc_id), ids in tokens_by_entry.items()]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(steps):
    penalties = dict(
        zip(accumulate(step for step, _ in steps), (penalty for _, penalty in steps))
    )
    *candidates, end = penalties

    def cost(cuts) -> float:
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise([0, *cuts])
        )

    min_cost = min(
        cost([*subset, end])
        for count in range(len(candidates) + 1)
        for subset in combinations(candidates, count)
    )
    assert (
        cost(find_optimal_cuts(list(penalties), list(penalties.values()), 10))
        == min_cost
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_lookup_matches_reference_tokenizer(texts):
    encoded = sentence_tokenizer(DEFINITION).encode([text.encode() for text in texts])
    assert [[*ids.tolist(), 1] for ids, _ in encoded] == list(map(plain_ids, texts))


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    docs_df = documents(
        spark, [(1, "a b c. d e f."), (2, "a b."), (3, "a b c d. e f g h i j k.")]
    )
    pieces = sort_and_validate_pieces(
        pack_in_order(
            docs_df, WORD_TOKENIZER_PATH, PackingConfig(max_tokens=10)
        ).collect(),
        10,
    )
    actual = [(piece.sequence_id, piece.doc_id, piece.length) for piece in pieces]
    assert actual == [(0, 1, 9), (1, 2, 4), (1, 3, 5), (2, 3, 9)]


def test_sample_data_is_fully_packed_in_order_with_low_padding(
    spark, sample_dir, sample_texts
):
    pieces = sort_and_validate_pieces(
        queries.packed_pieces(spark, sample_dir).collect(), 2048
    )
    expected_ids = {
        doc_id: np.array(plain_ids(text), "<u4")
        for doc_id, text in sample_texts.items()
    }
    packed_lengths = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_lengths[piece.doc_id],
            len(expected_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            expected_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_lengths[piece.doc_id] += piece.length
    assert list(packed_lengths.items()) == sorted(
        (doc_id, len(ids)) for doc_id, ids in expected_ids.items()
    )
    assert sum(packed_lengths.values()) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


@pytest.mark.parametrize("path", [WORD_TOKENIZER_PATH, BYTE_TOKENIZER_PATH])
def test_edge_case_rows_preserve_input_order(odd_docs, path):
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, plain_ids(text, tokenizer)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert (
        reassemble_documents(pack_in_order(odd_docs, path, by_id=False).collect(), 2048)
        == expected
    )


def test_edge_case_rows_and_oversized_sentence_are_packed_in_id_order(spark):
    rows = [*EDGE_CASE_ROWS[:-1], (9, "on and on " * 50)]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    pieces = pack_in_order(
        documents(spark, rows), WORD_TOKENIZER_PATH, PackingConfig(max_tokens=7)
    ).collect()
    assert reassemble_documents(pieces, 7) == [
        (doc_id, plain_ids(text)) for doc_id, text, *_ in sorted_rows
    ]


def test_document_batches_are_ordered_and_independent_of_input_partitioning(spark):
    docs_df = documents(spark, [(n**3, generate_text(n, 8)) for n in range(5000)])
    pieces_df = pack_in_order(docs_df, WORD_TOKENIZER_PATH)
    assert row_multiset(pieces_df) == row_multiset(
        pack_in_order(docs_df.repartition(5), WORD_TOKENIZER_PATH)
    )
    assert [
        doc_id for doc_id, _ in reassemble_documents(pieces_df.collect(), 2048)
    ] == [n**3 for n in range(5000)]
    assert pieces_df.selectExpr("sequence_id >> 32").distinct().count() > 2


@pytest.mark.parametrize("crowded_ids", [[None], [7], [None, 0, 7, 8]])
def test_skewed_ids_are_split_across_batches_in_order(spark, monkeypatch, crowded_ids):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_STRETCH", 32)
    texts = [generate_text(n, 3) for n in range(101)] + ["ki ki"] * 200
    rows = [(doc_id, "plain") for doc_id in [None, *range(200)]] + list(
        product(crowded_ids, texts)
    )
    pieces = pack_in_order(documents(spark, rows), WORD_TOKENIZER_PATH).collect()

    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    assert reassemble_documents(pieces, 2048) == [
        (doc_id, plain_ids(text)) for doc_id, text in sorted_rows
    ]
    assert (
        max(
            Counter(
                (piece.sequence_id >> 32, piece.doc_id) for piece in pieces
            ).values()
        )
        == 32
    )


@pytest.mark.parametrize("by_id", [True, False])
def test_empty_input(no_docs, by_id):
    assert pack_in_order(no_docs, WORD_TOKENIZER_PATH, by_id=by_id).isEmpty()
