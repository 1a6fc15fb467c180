"""Reference implementations of the queries in DuckDB SQL.

A query ``f`` that can be expressed in SQL has an ``f.sql`` file next to its module. The SQL favours
clarity over scalability, and the tests validate the Spark results against it.
"""

from collections.abc import Callable
from importlib import resources


def has_equivalent_sql(query: Callable) -> bool:
    return _get_sql_file(query).is_file()


def load_equivalent_sql(query: Callable) -> str:
    """Load the SQL for ``query`` as one statement over views named after the stored tables."""
    return with_shared_ctes(_get_sql_file(query).read_text("utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs (``offers``, ``matches``, ``recipes``, etc.) to a statement."""
    ctes = (
        resources.files("offerchef")
        .joinpath("offers_to_recipes.sql")
        .read_text("utf-8")
    )
    return f"{ctes}SELECT * FROM (\n{statement})"


def _get_sql_file(query: Callable):
    package = query.__module__.rpartition(".")[0]
    return resources.files(package).joinpath(f"{query.__name__}.sql")
