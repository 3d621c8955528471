"""Unit conversion for sources that store monetary amounts as integers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def cents_to_dollars(
    df: DataFrame, columns: Iterable[str], places: int = 2
) -> DataFrame:
    """Convert columns from integer cents to dollars, rounding half away from zero to ``places`` decimal places."""
    decimal_type = f"DECIMAL(18, {places})"
    return df.withColumns(
        {column: expr(f"CAST({column} * 0.01 AS {decimal_type})") for column in columns}
    )
