"""Registry for looking up predefined queries and jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    dashboard,
    evaluation,
    features,
    ingest,
    monitoring,
    profiling,
    questions,
    reports,
    scoring,
    storage,
    streams,
    training,
)

Plan = Callable[..., DataFrame]

PLAN_MODULES = (
    ingest,
    storage,
    profiling,
    reports,
    dashboard,
    questions,
    features,
    training,
    evaluation,
    scoring,
    streams,
    monitoring,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions of all plan modules, keyed by name, in definition order."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
