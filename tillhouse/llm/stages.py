"""Checkpointing for pipeline stages, so an interrupted run resumes after the last completed stage."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    stages: Sequence[Stage], docs: DataFrame, data_dir: str, output_dir: str
) -> DataFrame:
    """Run the stages and return the final output. Each writes Parquet under ``<output_dir>/<name>`` for the next to read.

    Each attempt writes to a new folder and is committed by a marker file that maps its input folder to that output.
    Committed stages are skipped, so use a new ``output_dir`` when the documents or settings change. To rerun a stage
    and all downstream stages, move its folder away. Concurrent runs are not supported.
    """
    spark, input_id = docs.sparkSession, "input"
    for name, stage in stages:
        folder = Folder(spark, f"{output_dir}/{name}")
        commit_marker = f"_result_for_{input_id}"
        if not folder.holds(commit_marker):
            attempt_id = uuid4().hex[:12]
            stage(spark, docs, data_dir).write.parquet(f"{folder.path}/{attempt_id}")
            folder.write_text(commit_marker, attempt_id)
        input_id = folder.read_text(commit_marker)
        docs = spark.read.parquet(f"{folder.path}/{input_id}")
    return docs
