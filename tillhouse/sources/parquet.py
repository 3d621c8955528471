"""Batch and streaming readers for Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import SCHEMAS


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a source's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))


def stream_source(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path(landing_dir, name))
