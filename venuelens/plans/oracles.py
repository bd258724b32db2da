"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

The statements live beside the operators they describe (``*_sql.py``
modules); tests run them over the stored tables, registered as views by table
name, and compare the rows with the Spark jobs.
"""

from __future__ import annotations

import importlib

_MODULES = [
    "venuelens.operators.search_sql",
    "venuelens.operators.history_sql",
    "venuelens.operators.ingest_sql",
    "venuelens.operators.profiles_sql",
    "venuelens.operators.geo_sql",
]


def all_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL."""
    out: dict[str, str] = {}
    for name in _MODULES:
        out.update(importlib.import_module(name).SQL)
    return out
