"""Tests that each corpus pipeline stage is applied and passes its output to the next stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.sources.scratch import materialize


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    # "grok" is a placeholder for a toxic word.
    base_rows = [
        (n, generate_text(n, 40) + "grok" * (n % 4 == 0), "en", "ab"[n % 2])
        for n in range(100, 300)
    ]
    original = generate_text(1, 3000)
    duplicate_rows = [
        (300, original),
        (301, original.replace(" ", "  ")),
        (302, original + "one more"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *base_rows, *duplicate_rows])
    )
    labels_df = table(
        spark, [(n, int(n % 4 == 0)) for n in range(100, 250)], "doc_id LONG, toxic INT"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    id_counts_by_stage = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    after_toxicity_filter, after_exact_dedup, after_near_dedup, after_mixing, _ = (
        id_counts_by_stage
    )

    assert after_toxicity_filter == Counter(
        [*EDGE_CASE_TEXTS, *(n for n in range(100, 300) if n % 4), 300, 301, 302]
    )
    assert after_exact_dedup == after_toxicity_filter - Counter([2, 6, 301])
    assert after_near_dedup == after_exact_dedup - Counter([3, 302])
    assert (
        after_mixing.keys() <= after_near_dedup.keys()
        and max(after_mixing.values()) == 3
    )
    assert (
        Counter(row.doc_id for row in docs_df.filter("start = 0").collect())
        == after_mixing
    )
    packed_lengths = docs_df.groupBy("entry_id", "doc_tokens").sum("length").collect()
    assert all(doc_tokens == length for _, doc_tokens, length in packed_lengths)


@pytest.mark.parametrize("rows", [[], [(1,)]], ids=["no rows", "nothing but an id"])
def test_output_is_empty_without_texts_or_labels(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id LONG, toxic INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
