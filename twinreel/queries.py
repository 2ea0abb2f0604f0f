"""Registry of named job, streaming, report and model queries. Each takes a SparkSession and a dataset directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from twinreel.jobs import queries as jobs
from twinreel.models import queries as models
from twinreel.plans import queries as plans
from twinreel.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (jobs, streaming, plans, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
