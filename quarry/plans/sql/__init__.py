"""SQL statements, one file per query, stating each result over the stored tables.

Each statement runs in DuckDB with every table registered as a view under its own name.
They are written in a different form from the Spark jobs (plain edge joins for mutual
friends, exploded tokens for sentiment, whole-table aggregates for the summaries), so a
test that compares the two checks the jobs rather than repeating them.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """All statements, keyed by the name of the query they state."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
