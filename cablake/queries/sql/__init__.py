"""DuckDB reference implementations of the queries, each in a SQL file named after its query.

They are written for clarity rather than speed. Tests validate the Spark results against them.
"""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """List the names of the queries that have a SQL implementation."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        n.removesuffix(".sql") for n in filenames if n.endswith(".sql") and n[0] != "_"
    )


def load_statement(query_name: str) -> str:
    """Load self-contained SQL for ``query_name``, which reads views named after the input tables."""
    return with_shared_ctes(_read_sql_file(query_name))


def with_shared_ctes(body: str) -> str:
    """Make ``body`` self-contained by prepending the shared CTEs and expanding SQL fragments."""
    return _expand_fragments(f"WITH $shared_steps SELECT * FROM (\n{body})")


def _expand_fragments(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the contents of ``_name.sql``."""
    return re.sub(
        r"\$(\w+)", lambda match: _expand_fragments(_read_sql_file(f"_{match[1]}")), sql
    )


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
