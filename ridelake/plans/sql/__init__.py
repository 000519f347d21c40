"""Reference SQL (DuckDB dialect) stating what the exact ride and log jobs return.

Each ``<job>.sql`` file is written against the raw tables registered as views under their own
names. Shared cleaning steps live in ``_<name>.sql`` files and are prepended as common table
expressions (``clean_rides``, ``clean_drivers``, ``clean_riders``, ``clean_reviews``, ``joined``,
``listens``), so each job's SQL reads like the job itself. The test-suite runs a job and its SQL
over the same tables and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Shared expressions in dependency order.
SHARED = ["clean_rides", "clean_drivers", "clean_riders", "clean_reviews", "joined", "listens"]


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def query(name: str) -> str:
    """Complete SQL for one job, shared expressions included."""
    body = _read(name)
    shared = ",\n".join(f"{c} AS (\n{_read('_' + c)}\n)" for c in SHARED)
    return f"WITH {shared}\n{body}"
