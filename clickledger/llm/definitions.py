"""Reference SQL (DuckDB dialect) defining the expected output of the corpus queries. Tests validate them against it."""

from importlib.resources import files

DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in (files(__package__) / "sql").iterdir()
}
