"""Tests for reading documents and for deduplicating and filtering them by id."""

import pytest

from tests.helpers import row_multiset
from tests.llm.corpus import shuffle_keys, table
from tillhouse.llm import documents, queries
from tillhouse.llm.documents import (
    deduplicate_by_id,
    split_by_id_bitmap,
    exclude_documents,
)


def test_deduplicate_keeps_first_row_per_id_with_arbitrary_columns(spark):
    rows = [
        (1, "b", 0),
        (1, "a", 2),
        (1, "a", 1),
        (2, "z", 3),
        (2, None, 4),
        (None, "c", 5),
    ]
    docs = table(spark, rows, "doc_id INT, text STRING, `odd.name` INT").selectExpr(
        "*", "map(1, 2) AS first"
    )
    deduped_df = deduplicate_by_id(docs)
    assert deduped_df.dtypes == docs.dtypes and sorted(
        deduped_df.drop("first").collect()
    ) == [(1, "a", 1), (2, None, 4)]


def test_deduplicate_does_not_shuffle_rows_with_unique_ids(spark):
    df = spark.range(1000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS vec_id", "string(id) AS text", "0 AS doc_id"
    )
    deduped_df = deduplicate_by_id(df, "vec_id")
    assert row_multiset(deduped_df) == row_multiset(
        df.filter("vec_id > 0 OR text = '0'")
    )
    assert "vec_id" not in shuffle_keys(deduped_df) and shuffle_keys(
        df.groupBy("vec_id").count()
    ) == ["vec_id"]


@pytest.mark.parametrize("doc_id", ["id", "id * 64", "xxhash64(id)"])
def test_bitmap_split_has_no_false_negatives_and_few_false_positives(spark, doc_id):
    docs = spark.range(20_000).selectExpr("id", f"{doc_id} AS doc_id")
    candidates_df, unmatched_df = split_by_id_bitmap(docs, docs.filter("id % 10 = 0"))
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty()
        and 2000 <= candidates_df.count() == 20_000 - unmatched_df.count() < 2100
    )


@pytest.mark.parametrize(
    "words", [1, 4], ids=["list too long for the bitmap", "crowded bitmap"]
)
def test_excludes_only_listed_documents_with_undersized_bitmap(
    spark, monkeypatch, words
):
    monkeypatch.setattr(documents, "BITMAP_WORDS", words)
    docs = spark.range(-300, 300).selectExpr(
        "id AS doc_id", "'' AS text", "0 AS word", "0 AS bits"
    )
    assert row_multiset(
        exclude_documents(docs, docs.filter("doc_id % 3 = 0"))
    ) == row_multiset(docs.filter("doc_id % 3 <> 0"))


@pytest.mark.parametrize(
    "job", ["toxicity_scores", "surrogate_texts", "token_matrices", "packed_pieces"]
)
def test_jobs_tolerate_invalid_utf8(spark, tmp_path, job):
    # The text deliberately contains invalid UTF-8 bytes.
    df = spark.sql(
        "SELECT 1L AS doc_id, string(X'61FF20C3') AS text, 'en' AS lang, 0 AS toxic"
    )
    for table_name in ("documents", "labels"):
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert len(getattr(queries, job)(spark, str(tmp_path)).collect()) == 1
