"""Reference SQL of the reports, for checking them against an independent engine.

Each ``<report>.sql`` file beside a report's code states in plain SQL (DuckDB dialect, over views
named like the tables) what that report returns. The test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["carepulse.operators"]


def reference_sql() -> dict[str, str]:
    """Report name -> reference SQL text."""
    out = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
