"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gapmart.plans import (
    audits,
    deliveries,
    design,
    disclosure_star,
    enrolment_star,
    estimates,
    history,
    indicator_star,
    profiles,
    reports,
    warehouse,
)
from gapmart.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    deliveries,
    disclosure_star,
    indicator_star,
    enrolment_star,
    warehouse,
    history,
    profiles,
    audits,
    design,
    reports,
    estimates,
    streams,
)


def get_all_jobs() -> dict[str, Job]:
    return discover_jobs(*_JOB_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules` that take `spark, data_dir` first."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
