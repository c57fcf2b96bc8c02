"""DuckDB SQL that states what named queries return, for checking them.

Each ``sql/<query>.sql`` file runs over the tables registered as views under
their own names (``order_file``, ``landing_orders`` and so on).
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every query with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
