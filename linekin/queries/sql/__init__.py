"""Reference implementations of the queries in plain DuckDB SQL. The tests check each query against its SQL.

The SQL favours clarity over speed and uses all-pairs comparisons freely; the library never runs it. Each
file holds any number of ``name AS (...)`` CTEs and then a SELECT, all separated by blank lines. Shared
CTEs are in ``definitions.sql``, and the input tables must be registered as views with the same names.
"""

from __future__ import annotations

import re
from importlib import resources


def build_statement(query_name: str) -> str:
    """Build the complete SQL statement for a query."""
    return prepend_ctes(_read_sql_file(query_name))


def prepend_ctes(sql: str) -> str:
    """Return the final SELECT of ``sql``, preceded by the CTEs it depends on. Local CTEs override shared ones."""
    *ctes, select = f"{_read_sql_file('definitions').strip()}\n\n{sql.strip()}".split(
        "\n\n"
    )
    available_ctes = {
        re.search(r"^(\w+) AS", cte, re.MULTILINE)[1]: cte for cte in ctes
    }
    required_ctes = []

    def add_dependencies(fragment: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", fragment):
            if cte := available_ctes.pop(name, None):
                add_dependencies(cte)
                required_ctes.append(cte)

    add_dependencies(select)
    return (
        "WITH\n" + ",\n".join(required_ctes) + f"\n{select}"
        if required_ctes
        else select
    )


def _read_sql_file(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
