"""Standalone data quality checks for any table. Most return violations, so an empty result means a pass.

Nulls are not violations, except in ``check_not_null`` or where noted. To run checks in a batch, see ``suite``.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions import classify, days_until, flag, literal, named, one_of
from tillhouse.functions.general import Scalar


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*named(row_count="count(*)"))
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(f"{column} IS NULL")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their ``row_count``."""
    return _value_counts(df, column).filter("row_count > 1")


def check_accepted_values(
    df: DataFrame, column: str, accepted: Iterable[Scalar]
) -> DataFrame:
    """Return values that are not in the accepted list, with their ``row_count``."""
    return _value_counts(df.filter(f"NOT {one_of(column, accepted)}"), column)


def check_relationships(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return foreign key values that are missing from the parent table, with their ``row_count``."""
    parent_keys_df = parent_df.selectExpr(
        f"{parent_column or column} AS {column}"
    ).distinct()
    return _value_counts(df, column).join(parent_keys_df, column, "left_anti")


def check_accepted_range(
    df: DataFrame, column: str, lowest: Scalar, highest: Scalar
) -> DataFrame:
    """Return the rows outside an inclusive range, with ``side`` set to below or above."""
    side_expr = classify({"below": f"{column} < {literal(lowest)}"}, otherwise="above")
    out_of_range_df = df.filter(
        f"{column} < {literal(lowest)} OR {column} > {literal(highest)}"
    )
    return out_of_range_df.selectExpr("*", f"{side_expr} AS side")


def check_unique_combination(
    df: DataFrame, columns: Sequence[str], **aggregations: str
) -> DataFrame:
    """Return duplicate composite keys with their ``row_count`` and any additional named aggregations.

    Null is treated as a regular value in this check.
    """
    return (
        df.groupBy(*columns)
        .agg(*named(row_count="count(*)", **aggregations))
        .filter("row_count > 1")
    )


def check_expression(df: DataFrame, condition: str) -> DataFrame:
    """Return the rows where a SQL condition is false."""
    return df.filter(f"NOT ({condition})")


def check_single_primary(df: DataFrame, key: str, primary_condition: str) -> DataFrame:
    """Return keys that have more than one primary row, with their ``primary_count``."""
    return check_unique(df.filter(primary_condition), key).withColumnRenamed(
        "row_count", "primary_count"
    )


def check_recency(
    df: DataFrame,
    column: str,
    max_age_days: int,
    as_of: date,
    group_by: str | None = None,
) -> DataFrame:
    """Return the latest date, its age in days and whether it is stale. A table with no dates is stale.

    The result has one row for the whole table, plus one per group if ``group_by`` is set.
    """
    latest_df = df.selectExpr(f"max({column}) AS newest_date")
    if group_by:
        latest_by_group_df = df.groupBy(group_by).agg(
            *named(newest_date=f"max({column})")
        )
        latest_df = latest_by_group_df.unionByName(latest_df, allowMissingColumns=True)
    age_expr = days_until("newest_date", as_of)
    return latest_df.selectExpr(
        "*",
        f"{age_expr} AS age_days",
        f"NOT {flag(f'{age_expr} <= {max_age_days}')} AS is_stale",
    )


def check_source_freshness(
    df: DataFrame,
    column: str,
    now: datetime,
    warn_after: timedelta = timedelta(days=1),
    error_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return one row with the age of the column's latest value and a status of pass, warn or error."""
    age_expr = f"floor(CAST(CAST({literal(now)} - newest_at AS INTERVAL SECOND) AS DECIMAL(24, 6)))"
    status_expr = classify(
        {
            "pass": f"age_seconds <= {warn_after.total_seconds()}",
            "warn": f"age_seconds <= {error_after.total_seconds()}",
        },
        otherwise="error",
    )
    return (
        df.selectExpr(f"CAST(max({column}) AS TIMESTAMP_NTZ) AS newest_at")
        .selectExpr("*", f"CAST({age_expr} AS BIGINT) AS age_seconds")
        .selectExpr("*", f"{status_expr} AS status")
    )


def check_scd2_integrity(
    history_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Count SCD Type 2 violations per natural key: inverted intervals, duplicate surrogate keys and no current row.

    ``history_df`` must have the columns ``valid_from``, ``valid_to`` and ``is_current``.
    """
    versions_df = history_df.groupBy(natural_key, surrogate_key).agg(
        *named(
            copies=f"count({surrogate_key})",
            inverted="count_if(valid_to < valid_from)",
            open="count_if(is_current)",
        )
    )
    rules = {
        "inverted_interval": "sum(inverted)",
        "repeated_key": "count_if(copies > 1)",
        "no_current_row": "IF(sum(open) = 0, 1L, 0L)",
    }
    return (
        versions_df.groupBy(natural_key)
        .agg(*named(**rules))
        .unpivot(natural_key, list(rules), "rule_name", "violation_count")
        .filter("violation_count > 0")
    )
