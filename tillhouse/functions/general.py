"""SQL literals, predicates and CASE expressions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | bool | int | float | Decimal | date | datetime | None


def named(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keywords, for ``agg`` and ``select``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Naive datetimes become ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"{'TIMESTAMP_LTZ' if value.tzinfo else 'TIMESTAMP_NTZ'} '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    return str(value)


def flag(condition: str) -> str:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return f"coalesce({condition}, false)"


def one_of(value: str, allowed_values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no allowed values."""
    in_list = ", ".join(map(literal, allowed_values))
    return f"{value} IN ({in_list})" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``, or return ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def classify(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the label of the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def integer_array(values: Sequence[int]) -> str:
    """Build an integer array from a string. Spark constant-folds it and parses it far faster than thousands of literals."""
    array_expr = f"split('{' '.join(map(str, values))}', ' ')" if values else "array()"
    return f"CAST({array_expr} AS ARRAY<BIGINT>)"


def range_number(value: str, bounds: str, max_bounds: int) -> str:
    """Count the bounds <= ``value`` (0 for null) by binary search of an ascending array of up to ``max_bounds`` items."""
    steps = ", ".join(
        str(2**power) for power in reversed(range(max_bounds.bit_length() or 1))
    )
    next_index = (
        f"IF(get({bounds}, reached + step - 1) <= {value}, reached + step, reached)"
    )
    return f"aggregate(array({steps}), 0, (reached, step) -> {next_index})"
