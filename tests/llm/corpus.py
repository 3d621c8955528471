"""Small corpora, made up for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bundle component component_id content copies count digest document draw fingerprint first keep_id kept key kind
    part place rank rejected score sequence_id shard size start stretch target threshold tokens toxic tree value
""".split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with at most ``num_partitions`` partitions. Missing trailing values default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(num_partitions)


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    return table(spark, rows, DOCUMENT_SCHEMA, num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def shuffle_keys(df: DataFrame) -> list[str]:
    """Return the first partitioning key of each shuffle in the physical plan."""
    return re.findall(
        r"Exchange \w+partitioning\((\w+)",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu é ß".split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words)


LONG_TEXT = generate_text(0, 150_000)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (4, "One", None, "b"),
    (5, "Same words  here, and there", "fr", "b"),
    (5, "Same words  here, and there", "fr", "b"),
    (6, "Same words\there, and there", "fr", None),
    (7, "b second text under one id", "de", "a"),
    (7, "a first text under one id", "de", "a"),
    (None, "no id at all", "en", "a"),
    (
        -8,
        "日本語のテキスト 😀 İstanbul ÉCOLE J̌ \x00 <|endoftext|> <|ENDOFTEXT|>",
        "ja",
        "é",
    ),
    (2**62, LONG_TEXT, "en", "b"),
]
# Expected text for each non-null id in EDGE_CASE_ROWS after deduplicating by id.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
}
