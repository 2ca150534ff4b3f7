"""DuckDB SQL reference implementations of the exact jobs, used to verify their results independently.

Each statement reads the input tables through views of the same name. Lines of the form
``-- uses: a, b`` declare dependencies on other statements, which it can query like tables.
"""

from importlib.resources import files

_SQL_DIRS = (files("fareloom.plans") / "sql", files("fareloom.streaming") / "sql")
_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared ones."""
    return sorted(
        entry.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for entry in sql_dir.iterdir()
    )


def build_sql(name: str) -> str:
    """Build the query for a statement, prepending its dependencies as common table expressions."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    paths = [
        path for sql_dir in _SQL_DIRS if (path := sql_dir / f"{name}.sql").is_file()
    ]
    if not paths:
        raise KeyError(f"no SQL statement is named {name}")
    sql = paths[0].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                _collect_dependencies(dependency.strip(), statements)
    statements.setdefault(name, sql)
