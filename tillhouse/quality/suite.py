"""Run declared checks in a batch, with one scan per table and one shuffle of the checked values.

Every check counts candidate rows by value. A uniqueness check selects all non-null values and allows those that
occur once; a relationship check selects all non-null values and allows those that also occur in the parent table;
most other checks select only violating rows. The checked tables are never joined, and counts are partially
aggregated before the shuffle, so skewed values add no extra cost. Because there is nearly one group per key, the
aggregation is materialized eagerly, with enough tasks to keep each partition small. A parent key is emitted only
once: the counts for the relationship check also show whether it is unique.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import IntegralType

from tillhouse.functions import flag, literal, named, one_of
from tillhouse.functions.general import Scalar
from tillhouse.operators.relations import create_literal_df, union_all
from tillhouse.sources.scratch import materialize_in_small_tasks

TableLoader = Callable[[str], DataFrame]

CHECK_KEY = ("table_name", "column_name", "check_name")

# How a check counts failures: violating rows, distinct violating values, or 1 if no row matches.
ROWS = "rows"
VALUES = "values"
ABSENCE = "absence"


class ChecksFailedError(Exception):
    """Raised when one or more required checks fail."""


@dataclass(frozen=True)
class Check:
    """A check definition for a table column. The factory functions below create the common types."""

    table: str
    column: str | None
    name: str
    suspects: str
    counts: str = ROWS
    forgiven_rows: int = 0
    parent: str | None = None


def not_null(table: str, column: str) -> Check:
    """Create a check that counts one failure per row where the column is null."""
    return Check(table, column, "not_null", f"{column} IS NULL")


def unique(table: str, column: str) -> Check:
    """Create a check that counts one failure per duplicated value."""
    return Check(
        table, column, "unique", f"{column} IS NOT NULL", VALUES, forgiven_rows=1
    )


def primary_key(table: str, column: str) -> list[Check]:
    """Create the uniqueness and not-null checks for a primary key column."""
    return [unique(table, column), not_null(table, column)]


def accepted_values(table: str, column: str, accepted: Iterable[Scalar]) -> Check:
    """Create a check that counts one failure per distinct value not in the accepted list."""
    return Check(
        table, column, "accepted_values", f"NOT {one_of(column, accepted)}", VALUES
    )


def accepted_range(table: str, column: str, lowest: Scalar, highest: Scalar) -> Check:
    """Create a check that counts one failure per row outside an inclusive range."""
    return Check(
        table,
        column,
        "accepted_range",
        f"{column} NOT BETWEEN {literal(lowest)} AND {literal(highest)}",
    )


def relationships(table: str, column: str, parent: str) -> Check:
    """Create a foreign key check that counts one failure per row with no match in the parent's same-named column."""
    return Check(table, column, "relationships", f"{column} IS NOT NULL", parent=parent)


def expression(table: str, column: str, condition: str) -> Check:
    """Create a check that counts one failure per row where the condition is false."""
    return Check(table, column, "expression", f"NOT ({condition})")


def single_primary(table: str, column: str, primary_condition: str) -> Check:
    """Create a check that counts one failure per key with more than one primary row."""
    return Check(
        table, column, "single_primary", primary_condition, VALUES, forgiven_rows=1
    )


def recency(table: str, column: str, max_age_days: int, as_of: date) -> Check:
    """Create a check that counts one failure unless some row is at most ``max_age_days`` old."""
    return Check(
        table,
        column,
        "recency",
        f"{column} >= {literal(as_of - timedelta(max_age_days))}",
        ABSENCE,
    )


def run_checks(load_table: TableLoader, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its ``failures`` and a ``status`` of pass or fail."""
    violations_df = _count_violating_values(load_table, checks)
    totals_df = violations_df.groupBy("check_no").agg(
        *named(rows="sum(row_count)", values="count(*)")
    )
    failures_expr = f"""CASE counts
        WHEN '{ROWS}' THEN coalesce(rows, 0)
        WHEN '{VALUES}' THEN coalesce(values, 0)
        WHEN '{ABSENCE}' THEN IF(rows IS NULL, 1, 0)
    END"""
    return (
        _checks_to_df(violations_df.sparkSession, checks)
        .join(materialize_in_small_tasks(totals_df), "check_no", "left")
        .selectExpr(
            *CHECK_KEY,
            f"{failures_expr} AS failures",
            f"IF({failures_expr} = 0, 'pass', 'fail') AS status",
        )
    )


def enforce_checks(load_table: TableLoader, checks: Sequence[Check]) -> None:
    """Run all the checks, then raise ``ChecksFailedError`` if any of them failed."""
    failed_checks = run_checks(load_table, checks).filter("status = 'fail'").collect()
    if failed_checks:
        raise ChecksFailedError(
            ", ".join(
                f"{row.check_name} on {row.table_name}.{row.column_name}"
                for row in failed_checks
            )
        )


def count_rows_and_run_checks(
    load_table: TableLoader, table_names: Sequence[str], checks: Sequence[Check]
) -> dict[str, tuple[int, list[Row]]]:
    """Return each table's row count and ``run_checks`` results, both computed in the same scan."""
    row_count_checks = [
        Check(name, None, "row_count", suspects="true") for name in table_names
    ]
    results = run_checks(load_table, [*row_count_checks, *checks]).collect()
    row_counts = {
        row.table_name: row.failures for row in results if row.column_name is None
    }
    check_results = [row for row in results if row.column_name is not None]
    return {
        name: (
            row_counts[name],
            [row for row in check_results if row.table_name == name],
        )
        for name in table_names
    }


def find_violations(load_table: TableLoader, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and violating value, with the value as a string and its row count."""
    violations_df = materialize_in_small_tasks(
        _count_violating_values(load_table, checks)
    )
    checks_df = _checks_to_df(violations_df.sparkSession, checks).filter(
        f"counts <> '{ABSENCE}'"
    )
    return violations_df.join(checks_df, "check_no").selectExpr(
        *CHECK_KEY,
        "coalesce(text, CAST(number AS STRING)) AS offending_value",
        "row_count",
    )


def _checks_to_df(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    rows = [
        (check_no, check.table, check.column, check.name, check.counts)
        for check_no, check in enumerate(checks)
    ]
    string_columns = dict.fromkeys([*CHECK_KEY, "counts"], "STRING")
    return create_literal_df(spark, rows, check_no="INT", **string_columns)


def _count_violating_values(
    load_table: TableLoader, checks: Sequence[Check]
) -> DataFrame:
    """Return each check's violating values (matching values for ``ABSENCE`` checks) with their row counts."""
    table_names = dict.fromkeys(
        name for check in checks for name in (check.table, check.parent) if name
    )
    shared_checks = _find_shared_unique_checks(checks)
    thresholds = {
        check_no: check.forgiven_rows
        for check_no, check in enumerate(checks)
        if check.forgiven_rows
    }
    parent_duplicate_expr = (
        "parent_rows > 1 AND (number IS NOT NULL OR text IS NOT NULL)"
    )
    return (
        union_all(
            _build_check_inputs(name, load_table(name), checks, shared_checks.values())
            for name in table_names
        )
        .groupBy("check_no", "number", "text")
        .agg(*named(all_rows="count(*)", parent_rows="count_if(is_parent)"))
        # A value found in the parent is not orphaned, so it can only violate the parent's uniqueness check, if any.
        .filter(
            f"IF(parent_rows = 0, all_rows > {_lookup_by_check_no(thresholds, 0)}, {parent_duplicate_expr})"
        )
        .selectExpr(
            f"IF(parent_rows = 0, check_no, {_lookup_by_check_no(shared_checks, None)}) AS check_no",
            "number",
            "text",
            "IF(parent_rows = 0, all_rows, parent_rows) AS row_count",
        )
        .filter("check_no IS NOT NULL")
    )


def _find_shared_unique_checks(checks: Sequence[Check]) -> dict[int, int]:
    """Map the index of one relationship check per parent key to the index of that key's uniqueness check, if any."""
    unique_to_relationship = {
        unique(check.parent, check.column): check_no
        for check_no, check in enumerate(checks)
        if check.parent
    }
    return {
        check_no: checks.index(check)
        for check, check_no in unique_to_relationship.items()
        if check in checks
    }


def _lookup_by_check_no(values: Mapping[int, int], otherwise: int | None) -> str:
    """Build a SQL expression that looks up the row's ``check_no`` in ``values``, defaulting to ``otherwise``."""
    when_clauses = " ".join(
        f"WHEN {check_no} THEN {value}" for check_no, value in values.items()
    )
    return (
        f"CASE check_no {when_clauses} ELSE {literal(otherwise)} END"
        if values
        else literal(otherwise)
    )


def _build_check_inputs(
    table: str,
    rows: DataFrame,
    checks: Sequence[Check],
    shared_check_nos: Collection[int],
) -> DataFrame:
    """Build a table's aggregation input: its candidate values, plus all its keys for checks where it is the parent.

    Checks in ``shared_check_nos`` reuse another check's counts and emit no rows.
    """
    integer_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }

    def build_struct_expr(check_no: int, check: Check, is_parent: bool) -> str:
        # Keep integers numeric, since they are cheaper to shuffle than strings.
        number_expr, text_expr = (
            (check.column, "NULL")
            if check.column in integer_columns
            else ("NULL", check.column or "NULL")
        )
        return f"""struct(
            {check_no} AS check_no,
            CAST({number_expr} AS BIGINT) AS number,
            CAST({text_expr} AS STRING) AS text,
            {is_parent} AS is_parent,
            {"true" if is_parent else flag(check.suspects)} AS is_sent
        )"""

    active_checks = [
        (check_no, check)
        for check_no, check in enumerate(checks)
        if check_no not in shared_check_nos
    ]
    table_structs = [
        build_struct_expr(check_no, check, is_parent=False)
        for check_no, check in active_checks
        if check.table == table
    ]
    parent_structs = [
        build_struct_expr(check_no, check, is_parent=True)
        for check_no, check in active_checks
        if check.parent == table
    ]
    return rows.selectExpr(
        f"inline(array({', '.join(table_structs + parent_structs)}))"
    ).filter("is_sent")
