"""Reference SQL definitions of query results.

Most queries have a ``.sql`` file next to their code that defines the expected result in DuckDB's
dialect, without optimising for scale. The tests compare the Spark jobs against these statements.
A file can include another with a ``${name}`` placeholder.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Check whether a SQL definition exists. Estimates and models have no single correct result."""
    return name in _find_sql_files()


def sql_definition(name: str) -> str:
    """Return the SQL definition of ``name`` with its includes expanded as subqueries."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"({sql_definition(ref)})" for ref in template.get_identifiers()}
    return template.safe_substitute(subqueries)
