"""Joins for keys that may be skewed, such as the guest customer or a best-selling product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions import all_of, month_number, named

# Size of the prefilter bitmap. Must be a power of two. It is broadcast as at most 262,144 64-bit words.
KEY_FILTER_BITS = 2**24


def skew_join_condition(left: str, right: str, operator: str = "=") -> str:
    """Build a key equality condition that forces the join to use its own shuffle.

    Adaptive query execution (AQE) splits a skewed join key across tasks only if both inputs come directly from a
    shuffle and no later step relies on the join's partitioning. An aggregate or window on the same key, just before
    or after the join, shares the join's shuffle and silently disables skew handling. The second equality, which
    Spark doesn't recognize as redundant, prevents that. The first still lets key filters propagate across the join.
    """
    return f"{left} {operator} {right} AND greatest({left}, {left}) {operator} greatest({right}, {right})"


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: str = "true",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that stays eligible for AQE skew join optimization.

    ``where`` is an additional join condition. Spark still broadcasts a side that is small enough.
    """
    join_keys = [on] if isinstance(on, str) else on
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    operator = "<=>" if nulls_match else "="
    key_conditions = [
        skew_join_condition(key, right_aliases[key], operator) for key in join_keys
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases),
        expr(all_of([*key_conditions, where])),
        how,
    )
    return joined_df.drop(*right_aliases.values())


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys appear in ``keys_df``, plus some false positives, without shuffling ``df``.

    Use this before a selective join. Key types must match on both sides. The keys are hashed into a fixed-size
    bitmap (a single-hash Bloom filter), with a false positive rate of about 6% per million keys.
    """
    # Avoid division: Spark treats its result as nullable and would add a null filter to ``keys_df``, preventing
    # scan reuse.
    bit_index = f"(xxhash64({', '.join(keys)}) & {KEY_FILTER_BITS - 1})"
    word_index = f"shiftright({bit_index}, 6)"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap_df = keys_df.groupBy(*named(_word=word_index)).agg(
        *named(_bits=f"bit_or({bit_mask})")
    )
    return df.join(
        broadcast(bitmap_df),
        expr(f"_word = {word_index} AND (_bits & {bit_mask}) <> 0"),
        "left_semi",
    )


def as_of_join(
    df: DataFrame,
    changes_df: DataFrame,
    key: str,
    date_col: str,
    effective_date_col: str,
) -> DataFrame:
    """Join each row to its key's latest change on or before its date, or to nulls. No row is dropped or duplicated.

    ``changes_df`` must have at most one row per key and effective date, so the number of dates bounds each window
    partition. Each change is exploded into the months of the year in which it is effective, at most twelve, and
    each row joins only on its own month. This gives an equi-join in which ``df`` is read once and a skewed key
    can be split.
    """
    first_month = month_number(effective_date_col)
    last_month = (
        f"least({month_number('date_sub(_replaced_on, 1)')}, {first_month} + 11)"
    )
    binned_df = (
        changes_df.selectExpr(
            "*",
            f"lead({effective_date_col}) OVER (PARTITION BY {key} ORDER BY {effective_date_col}) AS _replaced_on",
        )
        .selectExpr("*", f"explode(sequence({first_month}, {last_month})) AS _month")
        .withColumn("_month", expr("pmod(_month, 12)"))
    )
    probe_df = df.selectExpr("*", f"pmod({month_number(date_col)}, 12) AS _month")
    is_effective = f"{effective_date_col} <= {date_col} AND (_replaced_on IS NULL OR {date_col} < _replaced_on)"
    return skew_join(probe_df, binned_df, [key, "_month"], "left", is_effective).drop(
        "_month", "_replaced_on"
    )
