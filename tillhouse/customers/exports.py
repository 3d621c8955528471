"""Parse and load CSV exports of changed customers, landed as one row per line.

Each file has its own header, and Spark's CSV reader is too permissive to detect malformed lines,
so lines are validated and split with regular expressions.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tillhouse.functions import all_of, classify, flag, literal, month_number
from tillhouse.operators.joins import skew_join
from tillhouse.sources import schemas
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.warehouse import QUARANTINE, RAW, Warehouse

EXPORTS_TABLE = "raw_customer_exports"
LINE_KEY = ["file_name", "line_no"]
EXPORT_FIELDS = [
    *schemas.SCHEMAS["raw_customers"],
    StructField("loyalty_points", schemas.BIGINT),
]
EXPORT_COLUMNS = [field.name for field in EXPORT_FIELDS]

# A CSV field is either quoted, with inner quotes doubled, or contains no quotes or commas.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_LINE_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"

# The required format for each type. The subsequent cast catches invalid dates and overflows.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TYPE_PATTERNS = {
    schemas.BIGINT: r"-?\d+",
    schemas.MONEY: r"-?\d+(\.\d\d?)?",
    schemas.DATE: DATE_PATTERN,
    schemas.TIMESTAMP: rf"{DATE_PATTERN} \d\d:\d\d:\d\d",
}


def parse_exports(customer_export_lines: DataFrame) -> DataFrame:
    """Parse data lines into typed columns, mapping fields by name using each file's header.

    Invalid lines get a ``reject_reason`` (no_header, bad_shape or bad_value) and retain their raw
    ``line_text`` instead of parsed values.
    """
    lines_df = customer_export_lines.selectExpr(
        "*", f"{_split_fields('line_text')} AS fields"
    )
    positions = ", ".join(
        f"array_position(fields, '{column}') - 1 AS {column}"
        for column in EXPORT_COLUMNS
    )
    headers_df = lines_df.filter("line_no = 1").selectExpr(
        "file_name", "array_size(fields) AS width", f"struct({positions}) AS position"
    )
    raw_values_df = skew_join(
        lines_df.filter("line_no <> 1"), headers_df, "file_name", "left"
    ).selectExpr(
        "*",
        *(
            f"nullif(get(fields, CAST(position.{name} AS INT)), '') AS {name}"
            for name in EXPORT_COLUMNS
        ),
    )
    all_fields_valid = all_of(
        _is_valid_field(field)
        for field in EXPORT_FIELDS
        if field.dataType in TYPE_PATTERNS
    )
    reject_reason = classify(
        {
            "no_header": "position IS NULL",
            "bad_shape": f"NOT {flag('array_size(fields) = width')}",
            "bad_value": f"NOT ({all_fields_valid})",
        }
    )
    return raw_values_df.selectExpr(
        "*", f"{reject_reason} AS reject_reason"
    ).selectExpr(
        *LINE_KEY,
        *(
            f"IF(reject_reason IS NULL, {_try_cast_field(field)}, NULL) AS {field.name}"
            for field in EXPORT_FIELDS
        ),
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, line_text) AS line_text",
        "landed_at",
    )


def _split_fields(line: str) -> str:
    """Split a CSV line into unquoted fields, yielding null if it has a misplaced or unclosed quote."""
    is_well_formed = f"regexp_like({line}, {literal(CSV_LINE_PATTERN)})"
    fields = f"regexp_extract_all({line} || ',', {literal(f'({CSV_FIELD_PATTERN}),')})"
    unquoted = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"IF({is_well_formed}, transform({fields}, field -> {unquoted}), NULL)"


def _try_cast_field(field: StructField) -> str:
    return f"try_cast({field.name} AS {field.dataType.simpleString()})"


def _is_valid_field(field: StructField) -> str:
    pattern = literal(rf"\A{TYPE_PATTERNS[field.dataType]}\z")
    return f"{field.name} IS NULL OR regexp_like({field.name}, {pattern}) AND {_try_cast_field(field)} IS NOT NULL"


def load_exports(
    warehouse: Warehouse, customer_export_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append valid lines to the raw table, quarantine the rest, and return all accepted and rejected lines.

    The load is idempotent: lines already in a table are skipped, so reloading a file or retrying an interrupted run
    creates no duplicates. Accepted lines carry the sequence number of their load in ``load_no``.
    """
    raw_table = warehouse.table(RAW, EXPORTS_TABLE)
    quarantine_table = warehouse.table(QUARANTINE, EXPORTS_TABLE)
    quarantine_existed = quarantine_table.exists()
    parsed_df = materialize(
        parse_exports(_exclude_loaded_lines(raw_table, customer_export_lines))
    )
    load_no = (raw_table.progress() or 0) + 1
    accepted_df = parsed_df.filter("reject_reason IS NULL").drop(
        "reject_reason", "line_text"
    )
    raw_table.append(
        accepted_df.selectExpr("*", f"{load_no} AS load_no"), progress=load_no
    )
    quarantine_table.append(
        _exclude_loaded_lines(
            quarantine_table,
            parsed_df.filter("reject_reason IS NOT NULL").drop(*EXPORT_COLUMNS),
        )
    )
    # A no_header line is accepted once its file is redelivered in full. It stays in the quarantine table, so filter it out.
    return raw_table.read(), (
        _exclude_loaded_lines(raw_table, quarantine_table.read())
        if quarantine_existed
        else quarantine_table.read()
    )


def iter_pending_batches(
    accepted_df: DataFrame, progress: list[int] | None
) -> Iterator[tuple[list[int], DataFrame]]:
    """Yield ``(progress, batch)`` for each unprocessed batch, ordered by load number and landing month."""
    high_water_mark = progress or [0, 0]
    landing_month = month_number("landed_at")
    batch_keys = (
        accepted_df.filter(f"load_no >= {high_water_mark[0]}")
        .selectExpr("load_no", landing_month)
        .distinct()
        .collect()
    )
    for batch_key in sorted(map(list, batch_keys)):
        if batch_key > high_water_mark:
            yield batch_key, accepted_df.filter(
                f"load_no = {batch_key[0]} AND {landing_month} = {batch_key[1]}"
            )


def _exclude_loaded_lines(table: StoredTable, lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.join(table.read(), LINE_KEY, "left_anti")
        if table.exists()
        else lines_df
    )
