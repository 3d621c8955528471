"""Persistence for models and indexes, each stored as a table of any size plus a few small arrays."""

import io

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

ROWS, ARRAYS = "rows", "arrays.npz"


def save(
    path: str, rows: DataFrame, **arrays: float | np.ndarray | list[np.ndarray]
) -> None:
    """Write the table and arrays to a new folder. The arrays are written last, so an interrupted save cannot be loaded."""
    folder = Folder(rows.sparkSession, path)
    buffer = io.BytesIO()
    members = {}
    for name, value in arrays.items():
        members |= (
            {f"{name}/{index}": array for index, array in enumerate(value)}
            if isinstance(value, list)
            else {name: value}
        )
    np.savez_compressed(buffer, **members)
    rows.write.parquet(f"{folder.path}/{ROWS}")
    folder.write_bytes(ARRAYS, buffer.getvalue())


def load(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[str, np.ndarray | list[np.ndarray]]]:
    """Load the table and arrays written by ``save``. Nothing is unpickled, so no code from the folder is executed."""
    folder = Folder(spark, path)
    if not folder.holds(ARRAYS):
        raise FileNotFoundError(f"{folder.path} holds no finished model or index")
    arrays = {}
    for member, value in np.load(io.BytesIO(folder.read_bytes(ARRAYS))).items():
        name, is_list_item, _ = member.partition("/")
        arrays[name] = [*arrays.get(name, ()), value] if is_list_item else value
    return spark.read.parquet(f"{folder.path}/{ROWS}"), arrays
