"""Reference SQL that defines a query's expected output for its default arguments.

The files in ``sql/`` are written for readability in the DuckDB dialect, against views named after the warehouse
tables. The tests validate the Spark plans against them. ``${name}`` includes another file's statement as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Return the SQL definition of the query ``name`` with all includes expanded."""
    return expand_sql_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql_includes(statement: str) -> str:
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
