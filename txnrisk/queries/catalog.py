"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnrisk.queries import (
    anomalies,
    evaluation,
    preparation,
    reports,
    scoring,
    streams,
    topic,
    training,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: member
        for module in (
            uploads,
            topic,
            preparation,
            training,
            scoring,
            evaluation,
            reports,
            anomalies,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
