"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickfold.plans.archive import queries as archive
from tickfold.plans.daily import queries as daily
from tickfold.plans.history import queries as history
from tickfold.plans.live import queries as live
from tickfold.plans.messages import queries as messages
from tickfold.plans.models import queries as models
from tickfold.plans.points import queries as points
from tickfold.plans.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each `queries` module by name, in definition order."""
    return {
        name: member
        for module in (live, messages, history, archive, points, daily, quality, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
