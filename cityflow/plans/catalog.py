"""Catalog of this package's queries by name, with reference SQL for those that have an exact result."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

QUERY_MODULES = ("traffic", "environment", "risk", "learning", "jobs", "streams")


def get_module_queries(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of a module in this package, in definition order."""
    module = import_module(f"{__package__}.{module_name}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries and jobs, keyed by name."""
    return {
        name: query
        for module_name in QUERY_MODULES
        for name, query in get_module_queries(module_name).items()
    }


def has_sql(name: str) -> bool:
    """Return whether the `sql` directory contains reference SQL for the query."""
    return (files(__package__) / "sql" / f"{name}.sql").is_file()


def _read_sql_file(name: str) -> str:
    return (
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8").strip()
    )


def _expand_macros(sql: str) -> str:
    """Recursively expand `@name(argument)` to the expression in `macros/name.sql`, replacing `$1` with the argument."""
    return re.sub(
        r"@(\w+)\(((?:[^()]|\([^()]*\))*)\)",
        lambda match: f"({_expand_macros(_read_sql_file(f'macros/{match[1]}').replace('$1', match[2]))})",
        sql,
    )


def render_sql(name: str) -> str:
    """Render reference SQL as one DuckDB query over the landing tables. `{other}` includes `other.sql` as a CTE."""
    ctes: dict[str, str] = {}

    def register_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            ctes[cte_name] = re.sub(
                r"\{([a-z]\w+)\}",
                lambda match: register_cte(match[1]),
                _expand_macros(_read_sql_file(cte_name)),
            )
        return cte_name

    register_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
