"""Reference DuckDB queries that define each job's expected output. They are not meant to scale.

The queries live in each package's ``sql`` directory, and tests compare job results against them. A
query can include another with a ``$name`` placeholder.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_spec_names() -> list[str]:
    """List the names of all job queries and shared subqueries."""
    return sorted(_find_sql_files())


def load_spec_sql(name: str) -> str:
    """Load a query with its includes expanded. It expects views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_spec_sql(ref)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
