"""Spark SQL models and small helpers for composing relations."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce, update_wrapper
from inspect import signature
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import all_of, literal
from tillhouse.functions.general import Scalar

# Anything valid in a FROM clause: a table name, a view name or a parenthesized subquery.
Relation = str


class SqlModel:
    """A model defined by a function that takes relations and returns a SQL query.

    Spark's catalog stores a view only as SQL text, so models that are published as views are written this
    way. Call the model with batch or streaming DataFrames to get a DataFrame, or call its ``sql`` with
    relation names to get the query text.
    """

    def __init__(self, build_sql: Callable[..., str]):
        self.sql = build_sql
        update_wrapper(self, build_sql)

    def __call__(self, *args, **kwargs) -> DataFrame:
        arguments = signature(self.sql).bind(*args, **kwargs).arguments
        input_dfs = {
            name: value
            for name, value in arguments.items()
            if isinstance(value, DataFrame)
        }
        temp_views = {name: f"{name}_{uuid4().hex}" for name in input_dfs}
        spark = next(iter(input_dfs.values())).sparkSession
        try:
            for name, df in input_dfs.items():
                # Dropping a view uncaches its plan; the no-op filter keeps that plan distinct from the caller's.
                df.filter("true").createTempView(temp_views[name])
            return spark.sql(self.sql(**arguments | temp_views))
        finally:
            for view in temp_views.values():
                spark.catalog.dropTempView(view)


def select_sql(
    source: Relation, columns: Iterable[str], where: Iterable[str] = ()
) -> str:
    """Build a query that selects the column expressions from rows matching every predicate.

    In both expressions and predicates, names resolve to source columns even if an output alias has the same name.
    """
    return f"SELECT {', '.join(columns)} FROM {source} WHERE {all_of(where)}"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Scalar]], **schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a list of checks. Keywords map column names to types."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    columns = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} AS given({', '.join(schema)})"
    )


def collect_distinct_values(df: DataFrame, value_expr: str) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality expression, such as a month or partition id."""
    values_df = (
        df.selectExpr(f"{value_expr} AS value").filter("value IS NOT NULL").distinct()
    )
    return sorted(row.value for row in values_df.collect())
