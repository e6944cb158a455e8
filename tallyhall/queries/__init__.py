"""Entry points for every library output, each called as ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the exports as ``<table>.parquet``. Queries that write output also take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not module_info.ispkg
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
