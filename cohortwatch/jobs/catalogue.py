"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortwatch.jobs import (
    estimates,
    files,
    live,
    modelling,
    monitoring,
    participation,
    progress,
    quality,
    steps,
    upkeep,
)

MODULES = (
    monitoring,
    files,
    participation,
    quality,
    upkeep,
    progress,
    live,
    estimates,
    modelling,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
