"""Reference SQL that defines the expected result of each query.

Each ``<query>.sql`` file is stored next to the query's implementation. It targets DuckDB, favours
simplicity over scalability, and assumes the default run time. A ``$name`` placeholder expands to the
statement in ``<name>.sql``. The tests validate the Spark jobs against these statements.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _find_sql_files()


def plain_sql(name: str) -> str:
    """Return the query's reference SQL with placeholders expanded. It expects views named after the tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            subquery: f"(\n{plain_sql(subquery)})"
            for subquery in template.get_identifiers()
        }
    )
