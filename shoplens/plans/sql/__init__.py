"""Plain-SQL statements of what several analyses return.

Each ``<analysis>.sql`` file states an analysis in straightforward SQL over
the six shop tables (registered as views under their table names), with
brute-force joins where the DataFrame version uses a scalable operator. The
test suite runs them in DuckDB and compares the answers.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text that states analysis ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Analyses that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
