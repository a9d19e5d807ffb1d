"""Independent DuckDB statements that state what a query returns.

Each ``<query>.sql`` file lives beside the module that computes the query and
reads the source tables as views named after them (``equity_bars``,
``feat_daily``, ``snapshot_lines``, ``loader_runs``, ``vendor_pulls``,
``vendor_rows``).  Tests run them to check the Spark plans; they are never
used to compute anything.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "sources", "plans", "streaming")


def reference_sql(name: str) -> str | None:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
