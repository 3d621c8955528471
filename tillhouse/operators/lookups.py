"""Batch key lookups that avoid a full scan of a large table.

A join alone doesn't push its keys down to the scan. These range predicates are pushed down, so Parquet can skip
non-matching pages when the files are sorted.
"""

from itertools import pairwise

from pyspark.sql import DataFrame

from tillhouse.functions import named
from tillhouse.operators.joins import skew_join

MIN_BUCKET_BITS = 4
MAX_BUCKETS = 4096
MAX_RANGES = 64


def build_range_predicate(
    df: DataFrame, value_expr: str, column: str, template: str = "{}L"
) -> str:
    """Build a predicate on ``column`` that matches every value of an integer expression over ``df``, and few others.

    It has up to ``MAX_RANGES`` ranges, split at the widest gaps. ``template`` formats an integer bound as SQL.
    """
    values_df = df.selectExpr(f"{value_expr} AS value").filter("value IS NOT NULL")
    for bucket_bits in range(MIN_BUCKET_BITS, 64, 8):
        buckets = values_df.groupBy(
            *named(cell=f"shiftright(bigint(value), {bucket_bits})")
        )
        buckets = sorted(
            buckets.agg(*named(low="min(value)", high="max(value)")).take(
                MAX_BUCKETS + 1
            )
        )
        if len(buckets) <= MAX_BUCKETS:
            break
    if not buckets:
        return "false"
    gaps = sorted(pairwise(buckets), key=lambda pair: pair[0].high - pair[1].low)[
        : MAX_RANGES - 1
    ]
    gaps = sorted(
        (left.high, right.low) for left, right in gaps if right.low > left.high + 1
    )
    bounds = [
        template.format(x)
        for x in (
            buckets[0].low,
            *(end for gap in gaps for end in gap),
            buckets[-1].high,
        )
    ]
    return " OR ".join(
        f"{column} >= {low} AND {column} <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )


def reduce_to_key_bounds(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Reduce ``df`` to rows that give the same ``build_range_predicate`` results for an integer key and ``columns``.

    Only the minimum and maximum key of each bucket are kept, since no range starts or ends between them.
    """
    buckets = df.groupBy(
        *columns, *named(cell=f"shiftright(bigint({key}), {MIN_BUCKET_BITS})")
    )
    bounds_df = buckets.agg(*named(low=f"min({key})", high=f"max({key})"))
    return bounds_df.selectExpr(
        *columns, f"explode(array_distinct(array(low, high))) AS {key}"
    )


def filter_by_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose integer key appears in the batch."""
    return skew_join(
        df.filter(build_range_predicate(batch_df, key, key)),
        batch_df.select(key).distinct(),
        key,
        "left_semi",
    )
