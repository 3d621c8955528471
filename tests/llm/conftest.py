"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tillhouse.llm.queries import read_table


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with nulls, duplicates, empty and very long texts, and conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
