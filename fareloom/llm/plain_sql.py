"""DuckDB SQL reference implementations of the exact searches, used to verify their results independently."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query. It expects each table to be registered as a view of the same name."""
    return (files("fareloom.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
