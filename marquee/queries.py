"""Discover the library's query functions by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from marquee import jobs, models, plans, streaming

_QUERY_PREFIX = "query_"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all of the library's ``query_<name>(spark, data_dir)`` functions, keyed by name."""
    queries = {}
    for package in (plans, jobs, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.startswith(_QUERY_PREFIX):
                    queries[name.removeprefix(_QUERY_PREFIX)] = member
    return dict(sorted(queries.items()))
