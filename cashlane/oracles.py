"""DuckDB SQL stating the result of each report, kept as an independent check.

Each ``plans/sql/<job>.sql`` file is written join-then-group from the report's
definition, so comparing it with the Spark job checks the job's early
aggregation rather than repeating it. Money stays DECIMAL; ratios are rounded
half away from zero with integer arithmetic on cents, because DuckDB divides
decimals as doubles. The statements read views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = _load()
