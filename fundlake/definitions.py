"""Reference implementations of the job outputs in plain DuckDB SQL.

Each package stores these definitions in its ``sql`` directory, one file per result. They favor
clarity over scalability, and the tests validate the Spark jobs against them. A definition
references raw tables and other definitions by name.
"""

import re
from collections.abc import Mapping
from functools import cache
from importlib import resources

from fundlake.sources.field_definitions import FIELDS_SQL


@cache
def definitions() -> Mapping[str, str]:
    """Return all SQL definitions, keyed by name."""
    sql_by_name = dict(FIELDS_SQL)
    for package in resources.files("fundlake").iterdir():
        if (package / "sql").is_dir():
            for file in (package / "sql").iterdir():
                sql_by_name[file.name.removesuffix(".sql")] = file.read_text(
                    encoding="utf-8"
                )
    return sql_by_name


def resolve_dependencies(sql: str) -> list[str]:
    """Return the definitions a query depends on, directly or transitively, in topological order."""
    dependencies = []
    for name in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)):
        if name in definitions():
            dependencies += [*resolve_dependencies(definitions()[name]), name]
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(sql: str, loaded_before: str = "infinity") -> str:
    """Prepend a query's dependencies as CTEs so that it requires only the raw tables."""
    sql_by_name = {
        **definitions(),
        "load_cutoff": f"SELECT TIMESTAMP '{loaded_before}'",
    }
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql_by_name[name]})"
        for name in resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_definition_sql(name: str, loaded_before: str = "infinity") -> str:
    """Build a standalone query for the named definition, over rows loaded before the cutoff."""
    return build_standalone_sql(definitions()[name], loaded_before)
