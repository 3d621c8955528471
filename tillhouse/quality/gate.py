"""Quality gate that passes or fails a run on the checks not covered by the builds or the layer suites."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from tillhouse.functions import literal
from tillhouse.operators.relations import union_all
from tillhouse.quality import checks, declared, suite

HISTORY_RULES = ("inverted_interval", "repeated_key", "no_current_row")
STATUS_EXPR = "IF(failures > 0, 'fail', 'pass')"


def run_quality_gate(
    load_table: suite.TableLoader,
    as_of: date,
    departments: Sequence[str] = declared.DEPARTMENTS,
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status`` (pass, warn or fail). Only freshness can warn."""
    labels = {("dim_categories", "department"): departments, **declared.CLASS_LABELS}
    value_checks = [
        *(
            suite.accepted_range(*target, *bounds)
            for target, bounds in declared.ACCEPTED_RANGES.items()
        ),
        *(
            suite.accepted_values(*target, accepted)
            for target, accepted in labels.items()
        ),
    ]
    freshness_dfs = (
        _check_freshness(load_table, table, column, as_of)
        for table, column in declared.FRESHNESS_COLUMNS.items()
    )
    return union_all(
        [
            suite.run_checks(load_table, value_checks),
            *freshness_dfs,
            _check_duplicate_reviews(load_table),
            _check_history(load_table),
        ]
    )


def _check_freshness(
    load_table: suite.TableLoader, table: str, column: str, as_of: date
) -> DataFrame:
    freshness_df = checks.check_source_freshness(
        load_table(table), column, datetime.combine(as_of, time.min)
    )
    results_df = freshness_df.selectExpr(
        "'freshness' AS check_name",
        "IF(status = 'error', 1L, 0L) AS failures",
        "status",
    )
    return _format_results(
        results_df, table, column, status=f"IF(status = 'warn', status, {STATUS_EXPR})"
    )


def _check_duplicate_reviews(load_table: suite.TableLoader) -> DataFrame:
    duplicates_df = checks.check_unique_combination(
        load_table("raw_reviews"), ["product_id", "customer_id"]
    )
    return _format_results(
        duplicates_df.selectExpr(
            "'unique_combination' AS check_name", "count(*) AS failures"
        ),
        "raw_reviews",
    )


def _check_history(load_table: suite.TableLoader) -> DataFrame:
    table = "dim_inventory_history"
    sum_exprs = (
        f"coalesce(sum(IF(rule_name = '{rule}', violation_count, 0)), 0) AS {rule}"
        for rule in HISTORY_RULES
    )
    totals_df = checks.check_scd2_integrity(
        load_table(table), "product_id", "inventory_sk"
    ).selectExpr(*sum_exprs)
    return _format_results(
        totals_df.unpivot([], list(HISTORY_RULES), "check_name", "failures"), table
    )


def _format_results(
    results_df: DataFrame,
    table: str,
    column: str | None = None,
    status: str = STATUS_EXPR,
) -> DataFrame:
    target_exprs = (
        f"{literal(table)} AS table_name",
        f"string({literal(column)}) AS column_name",
    )
    return results_df.selectExpr(
        *target_exprs, "check_name", "failures", f"{status} AS status"
    )
