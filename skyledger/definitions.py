"""Reference SQL definitions of the queries, in DuckDB's dialect, for validating results.

Each is stored in a ``.sql`` file next to the code it describes. Leading ``-- uses: a, b`` lines declare
other definitions to include as CTEs; ``a as t`` substitutes ``a`` for the table ``t``.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a SQL definition. Estimates, models and iterative results have none."""
    return name in _files()


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the dataset's tables for the query ``name``."""
    sql_files = _files()
    statements: dict[str, str] = {}

    def add_statement(reference: str) -> None:
        source, _, alias = reference.partition(" as ")
        sql = sql_files[source].read_text(encoding="utf-8").strip()
        while sql.startswith(_USES_PREFIX):
            header, _, sql = sql.partition("\n")
            for dependency in header.removeprefix(_USES_PREFIX).split(","):
                add_statement(dependency.strip())
        statements.setdefault(alias or source, sql)

    add_statement(name)
    main_query = statements.pop(name)
    if not statements:
        return main_query
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query}\n)"
