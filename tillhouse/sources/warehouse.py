"""Warehouse layout: stored tables under a single root folder, with one catalog database per layer."""

from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions import literal
from tillhouse.sources.catalog import register_folder
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.stored_table import StoredTable

RAW = "raw"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
AUDIT = "audit"
LAYERS = (RAW, SILVER, GOLD, QUARANTINE, AUDIT)


class Warehouse:
    """Tables and views named ``<prefix><layer>.<name>``, with table data stored under ``<root>/<layer>/<name>``.

    Without a root, the warehouse uses a scratch folder. If the catalog is shared with other applications, a scratch
    warehouse also gets a unique database prefix so that a test run cannot overwrite production tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self._root = Folder(spark, root or create_scratch_folder(spark))
        self._prefix = prefix
        if (
            not root
            and spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            self._prefix = f"scratch_{uuid4().hex[:8]}_{prefix}"
        self._databases: set[str] = set()
        self._creating = Lock()

    def full_name(self, layer: str, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self._database(layer)}.{name}"

    def table(self, layer: str, name: str) -> StoredTable:
        """Return a handle to a stored table, which may not exist yet."""
        return StoredTable(
            self.spark, self.full_name(layer, name), f"{self._root.path}/{layer}/{name}"
        )

    def stored_tables(self) -> list[StoredTable]:
        """List all tables under the root that have a committed write."""
        path_parts = [
            folder.split("/")
            for layer in LAYERS
            for folder in self._root.find(f"{layer}/*")
        ]
        tables = [self.table(layer, name) for layer, name in path_parts]
        return [table for table in tables if table.exists()]

    def register_stored_tables(self) -> None:
        """Register all stored tables, for sessions that start with an empty catalog."""
        for table in self.stored_tables():
            table.register()

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a view, which Spark recomputes from its tables on every read."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(layer, name)} AS {query}"
        )

    def link(self, layer: str, name: str, schema: StructType, path: str) -> None:
        """Register Parquet files outside the warehouse as an external table, without copying them."""
        register_folder(
            self.spark,
            self.full_name(layer, name),
            schema,
            Folder(self.spark, path).path,
        )

    def materialization(self, layer: str, name: str) -> str:
        """Return a relation's type in the catalog: ``view`` or ``table``."""
        table_type = self.spark.catalog.getTable(self.full_name(layer, name)).tableType
        return "view" if table_type == "VIEW" else "table"

    def progress_folder(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, under the same root as the tables it writes."""
        return f"{self._root.path}/progress/{job_name}"

    def _database(self, layer: str) -> str:
        database = self._prefix + layer
        with self._creating:
            if database not in self._databases:
                location = literal(f"{self._root.path}/{layer}")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
                )
                self._databases.add(database)
        return database
