"""Configuration for a pipeline run."""

from dataclasses import dataclass
from datetime import date

# Pinned so that queries using the default config are reproducible.
DEFAULT_RUN_DATE = date(2025, 7, 1)


@dataclass(frozen=True)
class RunConfig:
    """Run date and output location for a pipeline run.

    ``as_of`` is the reference date for ages, recency and lookback windows. Without a ``warehouse_dir``,
    the run publishes to a temporary directory that lasts for the lifetime of the Spark application. A
    ``database_prefix`` such as ``dev_`` lets several warehouses share one catalog.
    """

    as_of: date = DEFAULT_RUN_DATE
    warehouse_dir: str | None = None
    database_prefix: str = ""

    def months_back(self, months: int) -> date:
        """Return the first day of the month ``months`` months before the run date."""
        year, month = divmod(12 * self.as_of.year + self.as_of.month - 1 - months, 12)
        return date(year, month + 1, 1)
