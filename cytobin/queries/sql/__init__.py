"""DuckDB reference implementations of the queries, used to verify their results independently.

Each `.sql` file is named for what it computes. It reads the study's tables as views and declares
dependencies on other statements in its `-- uses:` line. The statements favour clarity and are not
meant for large data.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_USES_PREFIX).replace(",", " ").split()
        ):
            if dependency not in statements:
                _collect_statements(dependency, statements)
    statements[name] = sql


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query, with its dependencies prepended as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
