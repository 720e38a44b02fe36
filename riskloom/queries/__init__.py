"""Predefined queries over a directory of the lender's Parquet tables, grouped by topic.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``; to set the output path, call the job in ``riskloom.plans`` instead.
Queries that can be expressed in plain SQL have a ``.sql`` file of the same name alongside them. It is a
straightforward DuckDB reference implementation that the tests compare the query against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries (the public functions of the topic packages), keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
