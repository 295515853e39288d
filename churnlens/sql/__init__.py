"""Reference SQL (DuckDB dialect) stating what a report returns.

Each ``<report>.sql`` file reads the churn tables by name and returns the
report's columns; the test suite runs it in DuckDB and compares the result
with the Spark report on the same tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Report name to SQL text, for every SQL file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
