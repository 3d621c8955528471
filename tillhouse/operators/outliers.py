"""Per-key outlier detection by z-score."""

from pyspark.sql import DataFrame

from tillhouse.functions import named
from tillhouse.operators.joins import prefilter_by_keys, skew_join

WIDE_INTEGER = "DECIMAL(38, 0)"


def find_outliers(
    df: DataFrame, key: str, value_expr: str, max_z: int = 3
) -> DataFrame:
    """Return rows whose integer value is more than ``max_z`` sample standard deviations above or below its key's mean.

    Adds the columns ``key_mean`` and ``key_stddev``. The statistics are aggregated and joined back, since a window
    would put all rows of a key in one task. Floating point cannot distinguish a value exactly on the threshold from
    one just beyond it, so borderline rows are compared in integer arithmetic unless that overflows.

    Each distinct value of a key is evaluated once, and few rows other than the outliers are shuffled in full.
    """
    values_df = df.selectExpr("*", f"{value_expr} AS _value")
    wide_value = f"CAST(_value AS {WIDE_INTEGER})"
    square = "try_multiply(_value, _value)"
    stats_df = values_df.groupBy(key).agg(
        *named(
            key_mean="avg(_value)",
            key_stddev="stddev_samp(_value)",
            _count=f"CAST(count(_value) AS {WIDE_INTEGER})",
            _sum="try_sum(_value)",
            _squares=f"IF(count({square}) = count(_value), try_sum({square}), NULL)",
        )
    )
    deviation = "abs(_value - key_mean)"
    threshold = f"{max_z} * key_stddev"
    # The same comparison, squared and cross-multiplied to eliminate division. Both terms below are scaled accordingly.
    diff = f"(_count * {wide_value} - _sum)"
    variance = f"(_count * _squares - CAST(_sum AS {WIDE_INTEGER}) * _sum)"
    exact_comparison = f"try_multiply(try_multiply({diff}, {diff}), _count - 1) > try_multiply({max_z**2} * _count, {variance})"
    is_outlier = f"{deviation} > 0.999 * {threshold} AND coalesce({exact_comparison}, {deviation} > {threshold})"
    nonzero_stddev_df = stats_df.filter("key_stddev > 0")
    outliers_df = skew_join(
        values_df.select(key, "_value").distinct(),
        nonzero_stddev_df,
        key,
        where=is_outlier,
    )
    keys = [key, "_value"]
    # Outlier keys and values are never null. With plain equality, Spark would add a not-null filter to only one of
    # the two uses of ``outliers_df``, preventing scan reuse.
    result_df = skew_join(
        prefilter_by_keys(values_df, outliers_df, keys),
        outliers_df,
        keys,
        nulls_match=True,
    )
    return result_df.drop("_value", "_count", "_sum", "_squares")
