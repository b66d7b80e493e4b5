"""Registry of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.plans import (
    audits,
    base_chain,
    estimates,
    ingest,
    learning,
    ledger,
    network,
    positions,
    pricing,
    quality,
    saved,
    steps,
    streams,
    users,
)

_JOB_MODULES = (
    ledger,
    saved,
    ingest,
    quality,
    audits,
    positions,
    pricing,
    users,
    base_chain,
    network,
    estimates,
    learning,
    streams,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
