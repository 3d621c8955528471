"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

# Spark sizes tasks by compressed input bytes. Short keys take about 15x that space in a hash table.
SMALL_TASK_BYTES = 8 * 2**20


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the Spark application."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"file://{tempfile.gettempdir()}"
    return Folder(spark, checkpoint_dir).make_temporary(f"tillhouse-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and return it with its lineage truncated.

    The result is written as Parquet, so downstream steps benefit from column pruning and Spark plans them with
    actual sizes instead of estimates.
    """
    return _checkpoint_to_parquet(rows.sparkSession, rows)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize a high-cardinality aggregate, scaling the shuffle partition count with the input size.

    Use this when there are about as many groups as input rows. ``repartition`` could also set the partition count,
    but would prevent partial aggregation of hot keys before the shuffle. The query runs in an isolated session so
    that concurrent jobs keep their configuration.
    """
    spark = rows.sparkSession
    isolated = rows.sparkSession.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            isolated.conf.set(key, value)
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    min_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min_partitions, 2 * _estimate_input_bytes(rows) // SMALL_TASK_BYTES
    )
    isolated.conf.set("spark.sql.shuffle.partitions", num_partitions)
    isolated.conf.set(initial_partitions_key, num_partitions)
    isolated.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", SMALL_TASK_BYTES
    )
    view = f"rows_{uuid4().hex}"
    # Dropping a view uncaches its plan; the no-op filter keeps that plan distinct from the caller's.
    rows.filter("true").createGlobalTempView(view)
    try:
        return _checkpoint_to_parquet(
            spark,
            isolated.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"),
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _checkpoint_to_parquet(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files from a sample of up to 100 files."""
    files = sorted(rows.inputFiles())
    sample_sizes = [
        Folder(rows.sparkSession, unquote(file)).size()
        for file in files[:: len(files) // 100 + 1]
    ]
    return sum(sample_sizes) * len(files) // max(len(sample_sizes), 1)
