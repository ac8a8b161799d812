"""Reference DuckDB SQL queries over the input tables, used by the tests to verify each job's output.

The queries are written for clarity, not for scale, and share no logic with the jobs. A file may begin with a line
``-- uses: a, b as c`` to include other files as CTEs. An alias shadows the input table or file of that name in
all subsequent CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").exists()


def load_statement(name: str) -> str:
    """Load the named SQL file as one self-contained statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str | None = None) -> None:
        if (alias or query_name) in ctes:
            return
        sql = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else []:
            add_cte(*dependency.split(" as "))
        ctes[alias or query_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
