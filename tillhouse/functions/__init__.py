"""Spark SQL expression builders.

The builders return SQL strings, so the same expression works in DataFrames, streams and catalog views.
"""

from tillhouse.functions.dates import days_until, month_number, month_start
from tillhouse.functions.general import (
    all_of,
    classify,
    flag,
    integer_array,
    literal,
    named,
    one_of,
    range_number,
)
from tillhouse.functions.numeric import (
    if_positive,
    mean,
    money,
    money_mean,
    money_or_zero,
    money_share,
    money_sum,
    percentage,
    ratio,
)
from tillhouse.functions.text import contains_word, digits, normalized, slug, title_case

__all__ = [
    "all_of",
    "classify",
    "contains_word",
    "days_until",
    "digits",
    "flag",
    "if_positive",
    "integer_array",
    "literal",
    "mean",
    "money",
    "money_mean",
    "money_or_zero",
    "money_share",
    "money_sum",
    "month_number",
    "month_start",
    "named",
    "normalized",
    "one_of",
    "percentage",
    "range_number",
    "ratio",
    "slug",
    "title_case",
]
