"""Exact column statistics for verifying that a load is complete."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tillhouse.functions import named
from tillhouse.operators.relations import create_literal_df, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per table and column, plus the total length of string columns.

    All columns are unpivoted and aggregated by value together, so each table is scanned once.
    """
    column_metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        stack_args = ", ".join(
            f"{column_no}, CAST({column} AS STRING)"
            for column_no, column in enumerate(df.columns, len(column_metadata))
        )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(df.columns)}, {stack_args}) AS (column_no, value)"
            )
        )
        column_metadata += [
            (name, field.name, field.dataType == StringType()) for field in df.schema
        ]

    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(*named(copies="count(*)"))
        .groupBy("column_no")
        .agg(
            *named(
                rows="sum(copies)",
                nulls="sum(IF(value IS NULL, copies, 0))",
                values="count(value)",
                characters="sum(copies * length(value))",
            )
        )
    )
    metadata_df = create_literal_df(
        stats_df.sparkSession,
        [(column_no, *metadata) for column_no, metadata in enumerate(column_metadata)],
        column_no="INT",
        table_name="STRING",
        column_name="STRING",
        is_text="BOOLEAN",
    )
    return metadata_df.join(stats_df, "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        "coalesce(rows, 0) AS row_count",
        "coalesce(nulls, 0) AS null_count",
        "coalesce(values, 0) AS distinct_count",
        "IF(is_text, coalesce(characters, 0), NULL) AS total_length",
    )
