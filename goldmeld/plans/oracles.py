"""DuckDB SQL that states what a query returns, one ``<query>.sql`` file per query
in ``goldmeld/plans/sql``.  The SQL reads the landed tables as views named after
them and uses plain OR joins and all-pairs comparisons, independent of the Spark
plans it checks."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
