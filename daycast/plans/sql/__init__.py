"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify job results.

Each ``<name>.sql`` is a single SELECT over the input tables. It may also reference other queries here by name.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the sorted names of all queries in this package, including shared intermediate queries."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in files(__name__).iterdir()
        if f.name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build the SQL for the named query, with its dependencies as common table expressions."""
    known_queries, sql_by_name = set(names()), {}

    def add_with_dependencies(query_name: str) -> None:
        sql = files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
        for table_name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if table_name in known_queries and table_name not in sql_by_name:
                add_with_dependencies(table_name)
        sql_by_name[query_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
