"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldcost.plans import (
    estimates,
    inbox,
    jobs,
    ledgers,
    parts,
    payroll,
    quality,
    shifts,
    streams,
    visits,
    workforce,
)

_JOB_MODULES = (
    inbox,
    visits,
    shifts,
    parts,
    quality,
    ledgers,
    payroll,
    workforce,
    jobs,
    streams,
    estimates,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
