"""Tests for running Python functions inside Spark tasks."""

import pyarrow as pa

from tillhouse.llm.tasks import BYTES_PER_BATCH, map_column


def test_map_column_limits_arrow_batch_size(spark):
    df = spark.range(0, 200, 1, 1).selectExpr("repeat(string(id % 10), 100000) AS text")
    batch_size_col = map_column(
        spark, df["text"], lambda texts: pa.array([texts.nbytes] * len(texts)), "LONG"
    )
    batch_sizes = [size for (size,) in df.select(batch_size_col).collect()]
    assert len(batch_sizes) == 200 and max(batch_sizes) < 2 * BYTES_PER_BATCH
