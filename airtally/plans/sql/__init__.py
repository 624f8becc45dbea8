"""DuckDB reference SQL for the queries, written for clarity rather than scale.

The statements read views named after the input tables and return UTC timestamps. The tests compare
each query with its reference statement.
"""

from importlib.resources import files

_SHARED_VIEWS_NAME = "shared_views"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    names = {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }
    return sorted(names - {_SHARED_VIEWS_NAME})


def build_statement(query_name: str) -> str:
    """Build the complete SQL statement for the named query."""
    return with_shared_views(_read_sql_file(query_name))


def with_shared_views(select_sql: str) -> str:
    """Prepend the shared CTEs for decoded messages and facts to a SELECT so it can run on the input tables."""
    return f"WITH\n{_read_sql_file(_SHARED_VIEWS_NAME)}SELECT * FROM (\n{select_sql}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
