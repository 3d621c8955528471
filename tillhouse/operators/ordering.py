"""Row numbers, ranks and exact percentiles over data too large to sort in one task.

A window over a whole table, or over a few large groups, runs in at most one task per group. These operators use
range partitioning to split the sort order into partitions of about equal size. The window runs within each
partition, and the totals of the preceding partitions are added as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, expr

from tillhouse.functions import named
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def running_totals(
    df: DataFrame,
    amounts: Mapping[str, str],
    order_by: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add two columns per named, non-null amount: ``<name>_before`` and ``<name>_total``.

    They sum the amount over the preceding rows and over all rows of the ``within`` group, respectively.
    ``order_by`` must not produce ties.
    """
    # The struct is never null and its null fields compare as equal, so it works as a null-safe join key.
    group_key = f"struct({', '.join(['true AS _present', *within])}) AS _group"
    # Range boundaries come from sampling, so materialize the rows to give both reads the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice", group_key
        )
    )
    offsets_df = partitioned_df.groupBy("_group", "_slice").agg(
        *named(**{f"_{name}": f"sum({amount})" for name, amount in amounts.items()})
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_exprs, output_cols = {}, {}
    for name, amount in amounts.items():
        before_col = f"{name}_before"
        offset_exprs[before_col] = (
            f"sum(_{name}) OVER (PARTITION BY _group ORDER BY _slice) - _{name}"
        )
        offset_exprs[f"{name}_total"] = f"sum(_{name}) OVER (PARTITION BY _group)"
        output_cols[before_col] = expr(f"{before_col} - ({amount})") + F.sum(
            expr(amount)
        ).over(running_window)
    offsets_df = offsets_df.select("_group", "_slice", *named(**offset_exprs))
    return (
        partitioned_df.join(offsets_df, ["_group", "_slice"])
        .withColumns(output_cols)
        .drop("_group", "_slice")
    )


def with_position(
    df: DataFrame, output_col: str, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1, as ``row_number`` does."""
    counted_df = running_totals(df, {"_rows": "1"}, order_by, within)
    return counted_df.selectExpr(*df.columns, f"_rows_before + 1 AS {output_col}")


def with_rank(
    df: DataFrame, output_col: str, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's rows by a column, descending with nulls last. Ties share a rank and leave a gap.

    Only distinct values are sorted, so a frequent value adds just one row to the sort.
    """
    df = materialize(df)
    counts_df = df.groupBy(*within, value_col).agg(*named(_ties="count(*)"))
    ranks_df = running_totals(
        counts_df, {"_rows": "_ties"}, [desc_nulls_last(value_col)], within
    ).selectExpr(*within, value_col, f"_rows_before + 1 AS {output_col}")
    return skew_join(df, ranks_df, [*within, value_col], nulls_match=True)


def exact_percentile(value_col: str, weight_col: str, percentile: int) -> str:
    """Build an aggregate expression for the percentile of a decimal value, interpolated linearly without rounding.

    Spark's ``percentile`` collects all of a group's values in one task. This instead expects one row per distinct
    value, with its frequency in ``weight_col``. First use ``running_totals``, ordered by ascending value, to add
    ``<weight_col>_before`` and ``<weight_col>_total``.
    """
    # The zero-based position of the percentile, in hundredths of a row.
    position = f"({percentile} * ({weight_col}_total - 1))"
    lower = f"max(IF({weight_col}_before <= {position} DIV 100, {value_col}, NULL))"
    upper = (
        f"max(IF({weight_col}_before <= ({position} + 99) DIV 100, {value_col}, NULL))"
    )
    return (
        f"({lower} + ({upper} - {lower}) * CAST(max({position} % 100) AS INT) * 0.01)"
    )
