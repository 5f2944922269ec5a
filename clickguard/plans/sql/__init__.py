"""Reference SQL (DuckDB dialect) stating what some queries return, one file per query.

The files read the raw tables as views named after them.  Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
