"""Registry of built-in queries by name, collected from the public functions of the ``queries`` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.database import queries as database
from skyledger.plans.load import queries as load
from skyledger.plans.maintenance import queries as maintenance
from skyledger.plans.models import queries as models
from skyledger.plans.network import queries as network
from skyledger.plans.operations import queries as operations
from skyledger.plans.quality import queries as quality
from skyledger.plans.reports import queries as reports
from skyledger.plans.sketches import queries as sketches
from skyledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        load,
        reports,
        quality,
        maintenance,
        database,
        operations,
        network,
        sketches,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
