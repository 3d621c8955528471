"""Watermark-based incremental reads for sources that record each row's load timestamp in ``loaded_at``."""

from pyspark.sql import DataFrame


def get_load_watermark(source: DataFrame) -> dict:
    """Return the latest load timestamp and the total row count of all earlier loads."""
    counts = source.groupBy("loaded_at").count()
    latest = counts.selectExpr(
        "string(max(loaded_at)) AS loaded_at",
        "sum(count) - max_by(count, loaded_at) AS rows",
    )
    return latest.first().asDict()


def filter_since_watermark(
    source: DataFrame, watermark: dict | None
) -> DataFrame | None:
    """Return the rows loaded at or after a watermark from ``get_load_watermark``.

    The bound is inclusive because the latest load may have been incomplete when the watermark was taken.
    Return None if there is no watermark, or if the row count of the earlier loads has changed.
    """
    if not watermark or not watermark["loaded_at"]:
        return None
    is_new = f"loaded_at >= TIMESTAMP_NTZ '{watermark['loaded_at']}'"
    return (
        source.filter(is_new)
        if source.filter(f"({is_new}) IS NOT TRUE").count() == watermark["rows"]
        else None
    )
