"""Helpers for running Python functions in Spark tasks with bounded batch sizes."""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from typing import TypeVar
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import create_scratch_folder

Item = TypeVar("Item")

ROWS_PER_CONVERSION = 64
BYTES_PER_BATCH = 1 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function with ``mapInArrow``, shipping this library so it need not be installed on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_column(
    spark: SparkSession,
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply a function from this library to a column as an Arrow UDF. All other columns stay in the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, batches)
        pa.default_memory_pool().release_unused()

    _prepare_session(spark)
    return arrow_udf(process_batches, return_type)(column)


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples. Input and output rows are serialized as Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in chunk_by_size(
            function(_iter_tuples(batches)), _estimate_row_bytes, BYTES_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*results)), arrow_schema)
        pa.default_memory_pool().release_unused()

    return map_batches(df, process_batches, schema)


def repartition_by_group_id(
    df: DataFrame, group_col: str, group_count: int
) -> DataFrame:
    """Repartition similarly sized groups by their zero-based id, avoiding the skew that hash collisions would cause."""
    num_partitions = min(
        group_count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, df[group_col].cast("int"))


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each chunk once its total size reaches or exceeds ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_CONVERSION):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_CONVERSION).columns
                )
            )


def _estimate_row_bytes(row: tuple) -> int:
    """Estimate the memory footprint of a row stored as Python objects."""
    size = 32 * len(row)
    for value in row:
        if isinstance(value, (str, bytes)):
            size += len(value)
        elif isinstance(value, list):
            size += 32 * len(value)
    return size


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size limit unless one is already configured.

    With Spark's default, the off-heap buffers for document batches can grow enough to exhaust executor memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BYTES_PER_BATCH)
    _ship_library(spark.sparkContext)


@cache
def _ship_library(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package.is_dir():
        return  # The package was imported from an archive, which spark-submit has already distributed.
    with ZipFile(buffer, "w") as archive:
        for file in package.rglob("*.py"):
            archive.writestr(
                file.relative_to(package.parent).as_posix(), file.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, create_scratch_folder(spark))
    archive_name = f"{package.name}-{uuid4().hex[:8]}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{archive_name}")
