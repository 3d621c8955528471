"""Reference implementations of the models in plain DuckDB SQL, used by the tests to verify Spark's results.

Each package has one file per result in its ``sql`` directory. The queries favor clarity over scalability and
assume the default run date. They reference each other's results by name.

DuckDB divides in floating point, so the queries cast each quotient to nine decimal places before rounding. This
ensures that exact halves round correctly.
"""

import re
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_plain_sql(*extra_dirs: Path) -> dict[str, str]:
    """Load each SQL file in the library and ``extra_dirs`` as a self-contained query over the raw tables."""
    sql_dirs = [Path(__file__).parent, *extra_dirs]
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.rglob("*.sql")
    }
    return {name: _inline_dependencies(name, queries) for name in queries}


def _inline_dependencies(name: str, queries: dict[str, str]) -> str:
    ctes = ",\n".join(
        f"{cte_name} AS (\n{queries[cte_name]})" for cte_name in _steps(name, queries)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str, queries: dict[str, str]) -> list[str]:
    """Return the names of a query's transitive dependencies in topological order, followed by its own name."""
    dependencies = dict.fromkeys(
        table
        for table in TABLE_REFERENCE_PATTERN.findall(queries[name])
        if table in queries
    )
    return list(
        dict.fromkeys(
            [*(step for table in dependencies for step in _steps(table, queries)), name]
        )
    )
