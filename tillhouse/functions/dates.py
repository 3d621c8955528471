"""Date arithmetic expressions."""

from datetime import date

from tillhouse.functions.general import literal

# Sentinel end date for the current row in an SCD Type 2 table.
OPEN_END_DATE = "DATE '9999-12-31'"


def days_until(date_expr: str, as_of: date) -> str:
    """Return the number of calendar days from a date or timestamp to the run date."""
    return f"datediff({literal(as_of)}, CAST({date_expr} AS DATE))"


def month_start(date_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'month')"


def month_number(date_expr: str) -> str:
    """Return a month index that increases by one per calendar month, across years."""
    return f"(12 * year({date_expr}) + month({date_expr}))"
