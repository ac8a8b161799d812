"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortloom.plans import (
    analytics,
    cohorts,
    incremental,
    loading,
    models,
    quality,
    reports,
    steps,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        reports,
        loading,
        cohorts,
        steps,
        quality,
        incremental,
        analytics,
        models,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
