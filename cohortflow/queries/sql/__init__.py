"""DuckDB SQL reference implementations used to cross-check the main queries for calendar 2019."""

from importlib.resources import files

_SHARED_SQL_FILES = ("_readings.sql", "_criteria.sql")


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    file_names = (
        file.name
        for file in files(__package__).iterdir()
        if file.name not in _SHARED_SQL_FILES
    )
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the source tables."""
    readings_ctes, criteria_ctes, query_sql = (
        (files(__package__) / file).read_text()
        for file in (*_SHARED_SQL_FILES, f"{name}.sql")
    )
    return f"WITH RECURSIVE\n{readings_ctes},\n{criteria_ctes}{query_sql}"
