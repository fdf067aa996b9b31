"""Named queries: each takes a session and a directory of input tables, and returns a DataFrame.

They run the operators and jobs on the tables listed in ``sources.parquet``. Queries that write
data use a new directory under ``spark.checkpoint.dir``. Where a result can be specified exactly,
``sql/<name>.sql`` provides a DuckDB reference query, and the tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from regulars.plans import (
    audits,
    corrections,
    customers,
    estimates,
    intake,
    lookups,
    ratios,
    streams,
    upkeep,
)

_MODULES = (
    intake,
    upkeep,
    lookups,
    ratios,
    customers,
    corrections,
    audits,
    streams,
    estimates,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def shared_sql_steps() -> str:
    """Return the ``WITH`` clause containing the CTEs shared by all SQL definitions."""
    return resources.files(__name__).joinpath("shared_steps.sql").read_text()


def sql_definitions() -> dict[str, str]:
    """Return DuckDB SQL keyed by query name. The SQL expects views named after the input tables."""
    shared_ctes = shared_sql_steps()
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_ctes}SELECT * FROM (\n{file.read_text()})"
        for file in resources.files(__name__).joinpath("sql").iterdir()
    }
