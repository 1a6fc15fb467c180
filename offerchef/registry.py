"""Discover queries by name: public functions whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from offerchef import baskets, learning, plans, reports, streaming


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for package in (plans, reports, baskets, learning, streaming):
        for _, module_name, _ in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_name)).items():
                if _is_query(member) and not name.startswith("_"):
                    queries[name] = member
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
