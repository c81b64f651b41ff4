"""Registry of the queries that can be run on a dataset folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wiredesk.analytics import queries as analytics
from wiredesk.curation import queries as curation
from wiredesk.models import queries as models
from wiredesk.monitoring import queries as monitoring
from wiredesk.plans import queries as flow
from wiredesk.plans import steps
from wiredesk.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (flow, streaming, monitoring, curation, analytics, models, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
