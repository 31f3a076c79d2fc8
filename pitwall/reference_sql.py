"""Reference SQL of the deterministic jobs, for checking them in DuckDB.

Each job's SQL sits beside its code as ``<job name>.sql`` and reads the raw
tables as views named after them (schedule, laps, weather, results,
entries).  The shared definitions they build on (distinct tables, current
views, features and history) are in ``sources/current_views.sql``; a job's
file either starts with ``SELECT`` or adds further ``, name AS (...)``
definitions first.  Parameters take the jobs' defaults (as_of 2025-06-01,
upcoming events as of 2025-09-15).
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ["operators", "plans", "sources"]
_PRELUDE = _PACKAGE / "sources" / "current_views.sql"


def job_sql(name: str) -> str:
    """The complete reference query of one job."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return _PRELUDE.read_text() + "\n" + path.read_text()
    raise KeyError(name)


def all_queries() -> dict[str, str]:
    names = sorted(
        p.stem for folder in _FOLDERS for p in (_PACKAGE / folder).glob("*.sql") if p != _PRELUDE
    )
    return {n: job_sql(n) for n in names}
