"""Helpers for building test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.files import Folder
from tillhouse.sources.parquet import source_path
from tillhouse.sources.schemas import SCHEMAS

# One valid synthetic row per source table. Tests specify only the fields they override.
VALID_ROWS = {
    "raw_customers": {
        "customer_id": 1,
        "email": "ada@shop.example",
        "created_at": "2025-01-01",
    },
    "raw_orders": {
        "order_id": 1,
        "customer_id": 1,
        "order_date": "2025-06-20",
        "order_status": "delivered",
        "total_amount": 10,
        "created_at": "2025-06-20",
    },
    "raw_order_items": {
        "order_item_id": 1,
        "order_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": 10,
        "line_total": 10,
        "created_at": "2025-06-20",
    },
    "raw_products": {"product_id": 1, "price": 10, "cost": 4, "is_active": True},
    "raw_marketing_campaigns": {
        "campaign_id": 1,
        "campaign_name": "June",
        "campaign_type": "email",
        "start_date": "2025-06-01",
        "end_date": "2025-06-30",
    },
    "raw_categories": {"category_id": 1, "category_name": "tools"},
    "raw_reviews": {
        "review_id": 1,
        "product_id": 1,
        "customer_id": 1,
        "rating": 5,
        "review_date": "2025-06-25",
    },
    "raw_suppliers": {
        "supplier_id": 1,
        "reliability_score": "0.8",
        "lead_time_days": 10,
    },
    "raw_product_suppliers": {
        "product_supplier_id": 1,
        "product_id": 1,
        "supplier_id": 1,
        "is_primary_supplier": True,
    },
    "raw_inventory_transactions": {
        "transaction_id": 1,
        "product_id": 1,
        "transaction_type": "restock",
        "quantity": 1,
        "transaction_date": "2025-03-01",
        "loaded_at": "2025-03-01",
    },
    "raw_inventory_snapshots": {
        "snapshot_id": 1,
        "product_id": 1,
        "snapshot_date": "2025-06-29",
    },
    "raw_campaign_touches": {
        "touch_id": 1,
        "campaign_id": 1,
        "customer_id": 1,
        "touched_at": "2025-06-19",
    },
    "customer_export_lines": {
        "file_name": "a.csv",
        "line_no": 1,
        "line_text": "",
        "landed_at": "2025-04-01",
    },
}


def arrow_table(source_name: str, changes: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from overrides of a source's valid row. Dates, timestamps and decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[source_name])
    full_rows = [VALID_ROWS[source_name] | overrides for overrides in changes]
    typed_rows = [
        {
            column: _coerce_value(value, schema.field(column).type)
            for column, value in row.items()
        }
        for row in full_rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def source(spark: SparkSession, source_name: str, *changes: dict) -> DataFrame:
    """Create a source DataFrame with one row per dict of overrides."""
    return spark.createDataFrame(
        arrow_table(source_name, changes), SCHEMAS[source_name]
    )


def create_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame from one sequence of values per column."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_sources(data_dir: Path, **changes: Iterable[dict]) -> str:
    """Write the source tables as Parquet and return the directory path. Unspecified sources are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, changes.get(name, [])), source_path(data_dir, name)
        )
    return str(data_dir)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def single_row_as_strings(df: DataFrame, *columns: str) -> list[str]:
    """Return the selected values of a single-row DataFrame as strings."""
    (row,) = df.select(*columns).collect()
    return [str(value) for value in row]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the query and return its total uncompressed shuffle size in bytes."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange":
                total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Wrap a batch or streaming DataFrame and return it with an accumulator that counts every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet files in a data directory."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that columns, types and values match the DuckDB result. Only floats are compared with a tolerance."""
    actual, expected = df.toArrow(), run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in float_cols:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        )
        assert actual[name].drop_null().to_pylist() == pytest.approx(
            expected[name].drop_null().to_pylist(), 1e-9, 1e-7
        )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(table: str, after: int = 0):
    """Allow ``after`` writes to a table, then fail the next once its files are written but not yet committed."""
    original_write_text = Folder.write_text
    allowed_writes = iter(range(after))

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(table.replace(".", "/"))
            and next(allowed_writes, None) is None
        ):
            raise Stopped(table)
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_text", failing_write_text)
        yield


@contextmanager
def stopping_before_statement(after: int):
    """Allow ``after`` DDL statements on catalog tables and views, then fail before the next one runs."""
    original_sql = SparkSession.sql
    allowed_statements = iter(range(after))

    def failing_sql(spark: SparkSession, statement: str) -> DataFrame:
        if (
            statement.startswith(("CREATE TABLE", "CREATE OR", "ALTER", "DROP"))
            and next(allowed_statements, None) is None
        ):
            raise Stopped(statement)
        return original_sql(spark, statement)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkSession, "sql", failing_sql)
        yield
