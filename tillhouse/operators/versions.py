"""Choosing among, and comparing, versions of keyed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import classify, literal
from tillhouse.operators.relations import Relation, SqlModel


@SqlModel
def deduplicate(rows: Relation, keys: Sequence[str], order_by: Sequence[str]) -> str:
    """The row of each key that comes last by ``order_by``, with the key's ``version_count``.

    Null counts as least, and ties go to the greatest row, so the answer doesn't depend on row order. Being
    an aggregate and not a window, this reduces a much-repeated key in every input task before the shuffle.
    """
    return f"""
        SELECT newest.*, version_count
        FROM (
            SELECT
                max(struct({", ".join(order_by)}, struct(*) AS whole_row)).whole_row AS newest,
                count(*) AS version_count
            FROM {rows}
            GROUP BY {", ".join(keys)}
        )
    """


def compare_versions(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """One row per key in either version of a table that has one row per key.

    ``old`` and ``new`` hold the whole row on each side, or null. ``change_type`` is inserted, deleted,
    updated or unchanged, going by ``columns`` with null equal to null. For updates, ``changed_columns``
    names those that differ.
    """
    differing = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, {literal(column)})"
        for column in columns
    )
    changed = (
        f"IF(old IS NULL OR new IS NULL, NULL, nullif(concat_ws(',', {differing}), ''))"
    )
    change_type = classify(
        {
            "inserted": "old IS NULL",
            "deleted": "new IS NULL",
            "updated": "changed_columns IS NOT NULL",
        },
        otherwise="unchanged",
    )
    return (
        old.selectExpr(key, "struct(*) AS old")
        .join(new.selectExpr(key, "struct(*) AS new"), key, "full")
        .selectExpr(key, "old", "new", f"{changed} AS changed_columns")
        .selectExpr("*", f"{change_type} AS change_type")
    )
