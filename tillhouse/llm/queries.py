"""Queries that run the operators on a data directory with production settings."""

import secrets
from collections.abc import Sequence
from functools import cache
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.mixing import MixConfig, Source, plan_mix
from tillhouse.llm.neighbors import nearest_neighbors
from tillhouse.llm.packing import PackingConfig, pack_in_order
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.llm.token_matrices import write_token_matrices
from tillhouse.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from tillhouse.llm.vocabularies import resolve_tokenizer_path
from tillhouse.sources.parquet import source_path
from tillhouse.sources.scratch import create_scratch_folder

IS_HOLDOUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
SECRET_CONFIG_KEY = "spark.tillhouse.surrogates.secret"


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


TRAINING_MIX = MixConfig(rotating_weights, share=1.0, max_repeats=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(source_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. A quarter is held out to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HOLDOUT})")


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbors of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (four-word shingles) and connected component (Hamming distance up to four)."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. ``predicted`` uses the default threshold, ``rejected`` the per-language one."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    predicted_expr = f"CAST(score >= {DEFAULT_THRESHOLD}D AS INT) AS predicted"
    return scored.selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        predicted_expr,
        "lang",
        "threshold",
        "rejected",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_matrices(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to a scratch folder as matrices with 2,048 ids per row, and read them back."""
    docs = read_table(spark, data_dir, "documents")
    path = f"{create_scratch_folder(spark)}/matrices"
    return write_token_matrices(
        docs, path, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, plus the number and kinds of replacements.

    The key is read from ``SECRET_CONFIG_KEY`` in the session config. If unset, a random key is generated once per process.
    """
    key = (spark.conf.get(SECRET_CONFIG_KEY, None) or _generate_secret()).encode()
    return replace_personal_data(
        read_table(spark, data_dir, "documents"), key
    ).selectExpr(
        "doc_id",
        "text",
        "cardinality(spans) AS replaced",
        "array_join(spans.kind, ',') AS kinds",
        "spans",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids.

    Sequences whose length is a power of two are batched without padding; all others are padded to the maximum length.
    """
    pieces = pack_in_order(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_length",
        f"IF(bit_count(sequence_length) = 1, sequence_length, {PackingConfig.max_tokens}) AS padded_length",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and the shards assigned to its copies."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * cardinality(copies) AS taken",
        "source",
        "array_join(copies.shard, ',') AS shards",
    )


@cache
def _generate_secret() -> str:
    return secrets.token_hex()
