"""Upserts by key that read and rewrite only the affected range partitions of a stored table."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.functions import integer_array, named, one_of, range_number
from tillhouse.operators.relations import collect_distinct_values
from tillhouse.sources.scratch import materialize
from tillhouse.sources.stored_table import StoredTable

ID_RANGE = "id_range"
LOWEST_ID = -(2**63)
RANGES_PER_TABLE = 2048
MIN_ROWS_PER_RANGE = 10_000

# Maps each key range's lower bound to its approximate row count.
Ranges = dict[int, int]


@dataclass(frozen=True)
class KeyedTable:
    """A stored table that is range-partitioned and upserted by a non-null integer ``key``.

    Range boundaries are chosen by row count, regardless of key distribution, and saved with the table. Each range
    targets ``min_rows_per_range`` rows or 1/2048 of the table, whichever is larger, and is split at twice that size.
    """

    table: StoredTable
    key: str
    min_rows_per_range: int = MIN_ROWS_PER_RANGE

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.table.exists()

    def progress(self) -> Any:
        """Return the ``progress`` value committed with the last upsert."""
        return self.table.progress()["job"]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version."""
        return self.table.read().drop(ID_RANGE)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in ``keys_df``."""
        candidates = self.table.read_partitions(
            collect_distinct_values(keys_df, self._range_of_key(self._ranges()))
        )
        return candidates.drop(ID_RANGE).join(
            keys_df.select(self.key).distinct(), self.key, "left_semi"
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        rows = materialize(rows)
        ranges = self._split(rows, {LOWEST_ID: rows.count()}, [LOWEST_ID])
        self.table.replace(
            self._in_ranges(rows, ranges),
            ID_RANGE,
            progress={"ranges": ranges, "job": None},
        )

    def upsert(self, changes: DataFrame, progress: Any = None) -> None:
        """Insert ``changes``, replacing all existing rows with matching keys. New columns are added to the schema."""
        changes, ranges = materialize(changes), self._ranges()
        touched = dict(
            changes.groupBy(*named(start=self._range_of_key(ranges))).count().collect()
        )
        merged = self.table.read_partitions(touched).drop(ID_RANGE)
        if touched:
            merged = changes.unionByName(
                merged.join(changes, self.key, "left_anti"), allowMissingColumns=True
            )
            ranges = self._split(
                merged,
                ranges | {start: ranges[start] + touched[start] for start in touched},
                touched,
            )
        self.table.replace_partitions(
            self._in_ranges(merged, ranges),
            touched,
            {"ranges": ranges, "job": progress},
        )

    def _ranges(self) -> Ranges:
        return {
            int(start): row_count
            for start, row_count in self.table.progress()["ranges"].items()
        }

    def _range_of_key(self, ranges: Ranges) -> str:
        lower_bounds = integer_array(sorted(ranges))
        return f"element_at({lower_bounds}, {range_number(self.key, lower_bounds, len(ranges))})"

    def _split(self, rows: DataFrame, ranges: Ranges, touched: Iterable[int]) -> Ranges:
        """Recount touched ranges that may be oversized, and split those that are at approximate key quantiles."""
        target_size = max(
            self.min_rows_per_range, sum(ranges.values()) // RANGES_PER_TABLE
        )
        split_candidates = [
            start for start in touched if ranges[start] >= 2 * target_size
        ]
        if not split_candidates:
            return ranges
        num_quantiles = 2 * (max(map(ranges.get, split_candidates)) // target_size)
        probabilities = ", ".join(f"{i / num_quantiles}D" for i in range(num_quantiles))
        subranges = (
            rows.selectExpr(self.key, f"{self._range_of_key(ranges)} AS start")
            .filter(one_of("start", split_candidates))
            .groupBy("start")
            .agg(
                *named(
                    held="count(*)",
                    ids=f"percentile_approx({self.key}, array({probabilities}))",
                )
            )
            .selectExpr("*", f"greatest(held DIV {target_size}, 1) AS pieces")
            .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
            .selectExpr(
                f"IF(piece = 0, start, ids[int(piece * {num_quantiles} DIV pieces)])",
                "held DIV pieces",
            )
        )
        return ranges | dict(subranges.collect())

    def _in_ranges(self, rows: DataFrame, ranges: Ranges) -> DataFrame:
        return rows.selectExpr("*", f"{self._range_of_key(ranges)} AS {ID_RANGE}").hint(
            "rebalance", ID_RANGE
        )
