"""Tests for toxicity classification on held-out texts and per-language threshold calibration."""

import numpy as np
import pytest

from tests.helpers import row_multiset, index_by_key
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    shuffle_keys,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries, text_cnn, toxicity

LABEL_SCHEMA = "doc_id LONG, toxic INT"
# Made-up placeholders for toxic words.
TOXIC_WORDS = ("grok", "zzyx", "vrang")


def generate_example_text(seed: int) -> str:
    """Generate a text that contains a toxic word if ``seed`` is divisible by 4."""
    return (
        generate_text(seed, 30)
        + (f"{TOXIC_WORDS[seed % 3]}! " if seed % 4 == 0 else "")
        + generate_text(-seed, 10)
    )


@pytest.fixture(scope="module")
def model():
    return text_cnn.train(
        [generate_example_text(n) for n in range(200)], np.arange(200) % 4 == 0, 0.25
    )


def test_classifies_unseen_texts(model):
    scores = model.scores([generate_example_text(n).upper() for n in range(200, 400)])
    assert ((scores >= 0.3) == (np.arange(200, 400) % 4 == 0)).all()


def test_detects_toxic_word_at_end_of_long_text(model):
    clean_score, toxic_score = model.scores([LONG_TEXT, LONG_TEXT + "(grok)"])
    assert clean_score < 0.3 < toxic_score


def test_scores_are_independent_of_batching_and_convolution_chunk_size(
    model, monkeypatch
):
    texts = [
        generate_example_text(4),
        "",
        "grok",
        " ?! ",
        generate_example_text(5),
        "a",
        generate_example_text(8),
    ]
    unbatched_scores = [model.scores([text])[0] for text in texts]
    monkeypatch.setattr(text_cnn, "WORDS_PER_CONVOLUTION", 7)
    assert model.scores(texts) == pytest.approx(unbatched_scores, rel=1e-4)


def test_wide_filters_learn_word_order():
    texts = [
        f"{generate_text(n, 6)} {'go away' if n % 2 else 'away go'} {generate_text(-n, 6)}"
        for n in range(500)
    ]
    labels = np.arange(500) % 2 == 1
    scores = text_cnn.train(texts[:400], labels[:400], 0.5).scores(texts[400:])
    assert np.mean((scores >= 0.5) == labels[400:]) >= 0.95


def test_f1_score_on_held_out_sample_data(spark, sample_dir, sample_texts):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    assert index_by_key(scored_df, "doc_id", "score").keys() == sample_texts.keys()
    labels_df = queries.read_table(spark, sample_dir, "labels")
    confusion = row_multiset(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )


def test_calibrates_thresholds_per_language(spark):
    scores = {"de": (0.555, 0.9), "en": (0.1, 0.9), None: (0.01, 0.125)}
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in (0, 1)
        for _ in range(10)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*rows, ("rare", 0.5, 0), ("rare", 0.6, 1)])
    ]
    scored_df = table(spark, rows, "doc_id LONG, lang STRING, score DOUBLE, toxic INT")
    thresholds_df = toxicity.calibrate_thresholds(scored_df.drop("toxic"), scored_df)
    assert index_by_key(thresholds_df, "lang", "threshold") == {
        "de": 0.56,
        "en": 0.3,
        None: 0.12,
    }


def test_training_sample_respects_limits_without_truncating_texts(spark, monkeypatch):
    monkeypatch.setattr(text_cnn, "train", lambda texts, labels, *_: (texts, labels))
    docs_df = documents(spark, [(n, f"{n:0100}") for n in range(100)])
    labels_df = table(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    for limits, rows_per_class in (
        (toxicity.SampleLimits(rows=7), 7),
        (toxicity.SampleLimits(chars=350), 3),
    ):
        texts, classes = toxicity.fit_classifier(docs_df, labels_df, limits)
        assert (
            list(map(len, texts)) == [100] * 2 * rows_per_class
            and classes.sum() == rows_per_class
        )


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                *((n, generate_example_text(n)) for n in range(100, 400)),
            ],
        )
    )
    edge_case_labels = [(None, 1), (1, None), (2, 0), (100, 0), (101, 0), (9999, 1)]
    labels_df = table(
        spark,
        [*edge_case_labels, *((n, int(n % 4 == 0)) for n in range(100, 300))],
        LABEL_SCHEMA,
    )
    filtered_df = toxicity.drop_toxic(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert index_by_key(filtered_df, "doc_id", "lang").keys() == {
        *EDGE_CASE_TEXTS,
        *(n for n in range(100, 400) if n % 4),
    }


def test_reloaded_filter_matches_original_and_avoids_shuffle(spark, tmp_path):
    train_df, test_df = (
        documents(
            spark,
            [(n, generate_example_text(n), "en") for n in range(start, start + 200)],
        )
        for start in (0, 200)
    )
    fitted = toxicity.ToxicityFilter.fit(
        train_df, train_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )
    fitted.save(str(tmp_path / "filter"))
    loaded = toxicity.ToxicityFilter.load(spark, str(tmp_path / "filter"))
    assert row_multiset(loaded.rate(test_df)) == row_multiset(fitted.rate(test_df))
    assert row_multiset(loaded.keep(test_df)) == row_multiset(
        test_df.filter("doc_id % 4 > 0")
    ) and not shuffle_keys(loaded.keep(test_df))
    with pytest.raises(FileNotFoundError, match="no finished model"):
        toxicity.ToxicityFilter.load(spark, str(tmp_path))


def test_empty_labels_or_documents(spark, odd_docs, no_docs):
    scored_df = toxicity.score_toxicity(odd_docs, table(spark, [], LABEL_SCHEMA))
    assert index_by_key(scored_df, "doc_id", "rejected") == dict.fromkeys(
        EDGE_CASE_TEXTS, False
    )
    assert toxicity.score_toxicity(
        no_docs, table(spark, [(1, 1)], LABEL_SCHEMA)
    ).isEmpty()
