"""Versioned Parquet tables with atomic writes.

Spark's overwrite deletes the old data before the new data exists, and its append can fail partway. Here each write goes
to a new folder and is committed only when a numbered version file lists that folder. Incomplete writes are never
visible, and a table can be overwritten by a query that reads from it. A single writer is assumed.
"""

import json
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.sources.catalog import register_folder, register_partitions
from tillhouse.sources.files import Folder

APPENDS_PER_FOLD = 8
# Filters on sorted files skip whole Parquet pages, so small pages reduce the data scanned per lookup.
ROWS_PER_SORTED_PAGE = 1000
# Tables are fully rewritten and old versions are retained, so use a higher-ratio codec than Spark's default.
COMPRESSION = "zstd"


class _Version(NamedTuple):
    """The manifest of a table version. ``writes`` lists the active folders of each write, oldest first."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    writes: Sequence[Sequence[str]] = ()
    appends: int = 0
    batch_id: int = -1
    progress: Any = None

    @property
    def folders(self) -> list[str]:
        return list(chain.from_iterable(self.writes))


class StoredTable:
    """A versioned Parquet table stored at ``path`` and registered in Spark's catalog as ``name``.

    Streaming jobs pass a ``batch_id`` with each write. A replay of the last committed batch is skipped, so retries are
    idempotent. An older batch is rejected, since it means the job has lost its checkpoint.
    Incremental jobs pass ``progress``, any JSON-serializable state such as a watermark, to be committed with the data.

    When using ``partition_by``, cluster the input by that column first, or every task will write a small file to
    every partition.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, path)
        self._seen = _Version()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def progress(self) -> Any:
        """Return the ``progress`` value committed with the last write."""
        return self._current().progress

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        batch_id: int | None = None,
        progress: Any = None,
    ) -> None:
        """Overwrite the table with ``rows``."""
        if self._is_new(batch_id):
            self._commit(
                rows,
                partition_by,
                [self._write(rows, partition_by)],
                batch_id=batch_id,
                progress=progress,
            )
        self.register()

    def append(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        batch_id: int | None = None,
        sort_by: str | Sequence[str] | None = None,
        progress: Any = None,
    ) -> None:
        """Append ``rows``. New columns are added to the schema and read as null for existing rows.

        Compaction is tiered: every eight appends are merged into one write, every eight of those into one, and so on.
        A million appends therefore leave fewer than 50 writes to read. Set ``sort_by`` to the columns or SQL
        expressions that readers will filter on.
        """
        sort_exprs = [sort_by] if isinstance(sort_by, str) else sort_by or []
        if self._is_new(batch_id):
            version = self._current()
            writes = list(version.writes)
            num_to_compact = _count_writes_to_compact(version.appends)
            if num_to_compact > 1:
                to_compact = self._read(chain(*writes[-num_to_compact:]))
                keys = _sort_keys(partition_by, sort_exprs)
                compacted = (
                    to_compact.repartitionByRange(*keys)
                    if keys
                    else to_compact.hint("rebalance")
                )
                writes[-num_to_compact:] = [
                    self._write(compacted, partition_by, sort_exprs)
                ]
            writes.append(self._write(rows, partition_by, sort_exprs))
            self._commit(
                rows, partition_by, writes, version.appends + 1, batch_id, progress
            )
        self.register()

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, progress: Any = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving other partitions unchanged."""
        version, partitions = self._current(), set(map(str, partitions))
        retained_folders = [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) not in partitions
        ]
        new_folders = self._write(rows, version.partition_by) if partitions else []
        self._commit(
            rows,
            version.partition_by,
            [retained_folders, new_folders],
            progress=progress,
        )
        self.register()

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        return self._read(self._current().folders)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions. Unlike a filter, this avoids listing the files of other partitions."""
        partitions = set(map(str, values))
        return self._read(
            folder
            for folder in self._current().folders
            if _parse_partition_value(folder) in partitions
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the last write."""
        return self._read(chain(*self._current().writes[-1:]))

    def register(self) -> None:
        """Register the current version in the catalog, as a view if the table is partitioned or has appends."""
        version, schema = self._current(), self._schema()
        if version.partition_by or version.appends:
            register_partitions(
                self.spark,
                self.name,
                schema,
                self._folder.path,
                version.folders or ["write_id=none"],
            )
        else:
            register_folder(
                self.spark,
                self.name,
                schema,
                f"{self._folder.path}/{version.folders[0]}",
            )

    def unused_folders(self) -> list[str]:
        """List folders of superseded or aborted writes. The library keeps them; a retention job may delete them."""
        version = self._current()
        active_folders = {folder.split("/")[0] for folder in version.folders}
        # A folder with a higher version number may belong to an in-progress write.
        candidates = (
            name
            for name in self._folder.find("write_id=*_*")
            if name < _write_prefix(version.number + 1)
        )
        return [
            f"{self._folder.path}/{folder}"
            for folder in candidates
            if folder not in active_folders
        ]

    def _current(self) -> _Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a directory listing."""
        number, step = self._seen.number, 1
        while step:
            if self._folder.holds(_version_file(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number > self._seen.number:
            self._seen = _Version(
                **json.loads(self._folder.read_text(_version_file(number)))
            )
        return self._seen

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(
                f"{self.name} has not been written to {self._folder.path}"
            )
        return StructType.fromJson(self._seen.schema)

    def _is_new(self, batch_id: int | None) -> bool:
        last_batch_id = self._current().batch_id
        if batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.name} holds batch {last_batch_id}, but its job's progress stands at {batch_id}"
            )
        return batch_id != last_batch_id

    def _read(self, folders: Iterable[str]) -> DataFrame:
        schema = self._schema()
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).filter("false")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def _write(
        self, rows: DataFrame, partition_by: str | None, sort_by: Sequence[str] = ()
    ) -> list[str]:
        folder = _write_prefix(self._current().number + 1) + uuid4().hex[:8]
        writer = rows.write
        if sort_by:
            writer = rows.sortWithinPartitions(*_sort_keys(partition_by, sort_by)).write
            writer = writer.option("parquet.page.row.count.limit", ROWS_PER_SORTED_PAGE)
        writer.parquet(
            f"{self._folder.path}/{folder}",
            partitionBy=partition_by,
            compression=COMPRESSION,
        )
        return (
            self._folder.find(f"{folder}/{partition_by}=*")
            if partition_by
            else [folder]
        )

    def _commit(
        self,
        rows: DataFrame,
        partition_by: str | None,
        writes: Sequence[Sequence[str]],
        num_appends: int = 0,
        batch_id: int | None = None,
        progress: Any = None,
    ) -> None:
        previous = self._current()
        schema = rows.schema.toNullable().jsonValue()
        batch_id = previous.batch_id if batch_id is None else batch_id
        version = _Version(
            previous.number + 1,
            schema,
            partition_by,
            writes,
            num_appends,
            batch_id,
            progress,
        )
        self._folder.write_text(
            _version_file(version.number), json.dumps(version._asdict())
        )


def _sort_keys(partition_by: str | None, sort_by: Sequence[str]) -> list[Column]:
    return [expr(key) for key in [partition_by, *sort_by] if key]


def _count_writes_to_compact(num_appends: int) -> int:
    """Return how many of the latest writes to compact after ``num_appends`` appends; 1 means no compaction."""
    if num_appends == 0 or num_appends % APPENDS_PER_FOLD:
        return 1
    return (
        APPENDS_PER_FOLD - 1 + _count_writes_to_compact(num_appends // APPENDS_PER_FOLD)
    )


def _version_file(number: int) -> str:
    return f"_versions/{number:010}.json"


def _write_prefix(number: int) -> str:
    return f"write_id={number:010}_"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
