"""All ready-made queries by name. Each takes a session and a feed folder."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from courtledger.jobs import queries as jobs
from courtledger.models import queries as models
from courtledger.plans import queries as plans
from courtledger.quality import queries as quality
from courtledger.reports import queries as reports
from courtledger.streaming import queries as streaming

Query = Callable[..., DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in (jobs, plans, quality, reports, models, streaming)
    for name, query in _discover_queries(module).items()
}
