"""CSV sources: comma-separated UTF-8 with a header, quotes escaped by doubling, and empty fields for null."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField, StructType

from tillhouse.functions import literal, named, one_of
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import SCHEMAS, SHOP_SOURCES, TEXT
from tillhouse.sources.warehouse import RAW, Warehouse

STRICT_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    # Defaults to NUL, which makes the reader treat NUL characters as escapes and drop them.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "enableDateTimeParsingFallback": False,
}


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed without losing records."""


def csv_path(csv_dir: str, name: str) -> str:
    """Return the path of a source's CSV file or directory, e.g. ``orders.csv`` for ``raw_orders``."""
    return f"{csv_dir}/{name.removeprefix('raw_')}.csv"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with the given schema, accepting LF or CRLF line endings.

    An unclosed quote raises ``MalformedCsvError`` eagerly. A header mismatch, a malformed record, or a decimal that
    is not in plain notation or exceeds its type's scale fails the Spark job that reads the rows.

    Quoted fields may contain line breaks, so files are not splittable: deliver a large source as many files.
    """
    crlf_files = _check_quotes_and_find_crlf_files(spark, path, schema.names[0])
    read_fields = [
        StructField(f.name, TEXT) if isinstance(f.dataType, DecimalType) else f
        for f in schema
    ]

    def read(**options: str) -> DataFrame:
        return spark.read.options(**STRICT_READ_OPTIONS, **options).csv(
            path, StructType(read_fields)
        )

    df = read()
    if crlf_files:
        # Set lineSep explicitly: when the reader auto-detects CRLF, it also converts CRLF in quoted fields to LF.
        is_crlf = one_of("_metadata.file_path", crlf_files)
        df = df.filter(f"NOT {is_crlf}").union(read(lineSep="\r\n").filter(is_crlf))
    return df.selectExpr(*map(_strict_cast_expr, schema))


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files to a new directory. All values except empty strings round-trip through ``read_csv``.

    A ``compression`` codec such as ``gzip`` does not reduce read parallelism, since CSV sources are never split.
    """
    df.write.options(timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path,
        compression=compression,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def seed(
    warehouse: Warehouse, csv_dir: str, sources: Iterable[str] = SHOP_SOURCES
) -> None:
    """Overwrite each source's raw table from its CSV files.

    If a source fails to load, its existing table is left unchanged. The other sources are still loaded before the
    error is raised.
    """

    def load_source(name: str) -> None:
        warehouse.table(RAW, name).replace(
            read_csv(warehouse.spark, csv_path(csv_dir, name), SCHEMAS[name])
        )

    run_concurrently(warehouse.spark, load_source, sources)


def _check_quotes_and_find_crlf_files(
    spark: SparkSession, path: str, first_column: str
) -> list[str]:
    """Validate that every file has balanced quotes, and return the files whose header ends in CRLF.

    Spark's reader treats an unclosed quote in a record's last field as extending to the end of the file.
    """
    header_pattern = literal(rf'(?i)\A\uFEFF?"?{first_column}"?[,\r]')
    flagged_files = (
        spark.read.text(path, lineSep="\n")
        .groupBy("_metadata.file_path")
        .agg(
            *named(
                is_open="""sum(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1""",
                is_crlf=rf"bool_or(endswith(value, '\r') AND regexp_like(value, {header_pattern}))",
            )
        )
        .filter("is_open OR is_crlf")
        .collect()
    )
    if malformed_paths := [file.file_path for file in flagged_files if file.is_open]:
        raise MalformedCsvError(
            f"a quote is never closed in {', '.join(malformed_paths)}"
        )
    return [file.file_path for file in flagged_files]


def _strict_cast_expr(field: StructField) -> str:
    """Build a SQL expression that validates and casts a decimal column, passing other types through.

    Decimals are read as strings because Spark's reader would round them and strip commas.
    """
    name, data_type = field.name, field.dataType
    if not isinstance(data_type, DecimalType):
        return name
    is_valid = f"regexp_like({name}, {literal(rf'\A[+-]?\d*+(\.\d{{0,{data_type.scale}}}+0*+)?\z')})"
    error_expr = f"raise_error('{name} holds ' || {name} || ', which is no plain {data_type.simpleString()}')"
    cast_expr = f"IF({is_valid}, try_cast({name} AS {data_type.simpleString()}), NULL)"
    return f"IF({name} IS NULL, NULL, coalesce({cast_expr}, {error_expr})) AS {name}"
