"""Registry of predefined queries for the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from userlake.functions import queries as functions
from userlake.generation import queries as generation
from userlake.matching import queries as matching
from userlake.models import queries as models
from userlake.plans import queries as plans
from userlake.plans import step_queries as steps
from userlake.quality import queries as quality
from userlake.reports import queries as reports
from userlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        generation,
        functions,
        steps,
        plans,
        reports,
        quality,
        matching,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
