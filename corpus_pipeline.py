"""Corpus pipeline: toxicity filtering, exact and near deduplication, source mixing and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except packing preserve
their input columns, regardless of column names.

Every stage treats null text as empty, treats a null language or source as a regular value, processes text without
truncation, and returns an empty result for empty input. The first four stages drop rows with a null id and deduplicate
by id, keeping the first row ordered by text. The packing stage packs every input row.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.packing import pack_in_order
from tillhouse.llm.queries import (
    TRAINING_MIX,
    WORD_TOKENIZER,
    read_table,
    training_labels,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.stages import run_stages
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.llm.vocabularies import resolve_tokenizer_path
from tillhouse.sources.scratch import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the per-language toxicity threshold learned from the ``labels`` table."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by a SimHash Hamming distance of at most four."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights in shuffled shards, using each document at most three times."""
    return mix_sources(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, including repeats, into sequences in mix order and return the pieces with their token ids."""
    return pack_in_order(docs, resolve_tokenizer_path(WORD_TOKENIZER), by_id=False)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table. Each stage's output is written as Parquet and read by the next.

    If ``output_dir`` is set, outputs are persisted there and an interrupted run resumes by skipping completed stages.
    """
    return run_stages(
        STAGES,
        read_table(spark, sf_dir, "documents"),
        sf_dir,
        output_dir or create_scratch_folder(spark),
    )
