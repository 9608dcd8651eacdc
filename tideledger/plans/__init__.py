"""Predefined queries and jobs.

Each takes a Spark session and the input data directory, and returns a DataFrame. Jobs write their
tables to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide independent
reference implementations in DuckDB SQL for testing.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, _is_query)
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        member.__module__.startswith(f"{__name__}.")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
