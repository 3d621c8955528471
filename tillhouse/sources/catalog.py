"""Spark catalog registration. Tables are always external, so no statement here modifies their data files.

A name is switched to new data atomically, so readers can always resolve it and an interrupted run cannot leave it
empty. Only converting between a table and a view, or changing an unpartitioned table's schema, requires a drop and
recreate, because the catalog cannot do either in a single statement.
"""

from collections.abc import Collection
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions import literal


def register_folder(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Register ``name`` as an external table over the Parquet files under ``location``."""
    relation_type = _get_relation_type(spark, name)
    if relation_type == "TABLE":
        existing_columns = [
            (row.col_name, row.data_type)
            for row in spark.sql(f"DESCRIBE {name}").collect()
        ]
        if existing_columns == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
            return
    if relation_type:
        spark.sql(f"DROP {relation_type} {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet LOCATION {literal(location)}"
    )


def register_partitions(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partitions: Collection[str],
) -> None:
    """Register ``name`` as a view over one or more partitions under ``location``, e.g. ``write_id=7/month=2025-03``.

    The partitions are added to a new backing table, and the view is repointed only once that table is complete.
    """
    relation_type = _get_relation_type(spark, name)
    old_backing_tables = _list_backing_tables(spark, name)
    backing_table = f"{name}__files_{uuid4().hex[:8]}"
    partition_values = [
        dict(unquote(segment).split("=", 1) for segment in partition.split("/"))
        for partition in partitions
    ]
    fields = [
        *schema,
        *(
            StructField(column, StringType())
            for column in partition_values[0]
            if column not in schema.names
        ),
    ]
    specs = (
        ", ".join(f"{column} = {literal(value)}" for column, value in values.items())
        for values in partition_values
    )
    spark.sql(
        f"CREATE TABLE {backing_table} ({StructType(fields).toNullable().toDDL()}) USING parquet"
        f" PARTITIONED BY ({', '.join(partition_values[0])}) LOCATION {literal(location)}"
    )
    spark.sql(
        f"ALTER TABLE {backing_table} ADD {' '.join(f'PARTITION ({spec})' for spec in specs)}"
    )
    if relation_type == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(schema.names)} FROM {backing_table}"
    )
    for old_table in old_backing_tables:
        spark.sql(f"DROP {_get_relation_type(spark, old_table)} {old_table}")


def _list_backing_tables(spark: SparkSession, name: str) -> list[str]:
    database, table = name.split(".")
    rows = spark.sql(f"SHOW TABLES IN {database} LIKE '{table}__files_*'").collect()
    return [f"{database}.{row.tableName}" for row in rows]


def _get_relation_type(spark: SparkSession, name: str) -> str | None:
    """Return "TABLE", "VIEW", or None if ``name`` does not exist.

    Raises ValueError for views not created by this module, and for managed tables, as dropping one deletes its files.
    """
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "VIEW" and _list_backing_tables(spark, name):
        return table_type
    if table_type != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table; refusing to replace it"
        )
    return "TABLE"
