"""Registry of the jobs that require only a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from colsight.plans import (
    approximate,
    detection,
    discovery,
    evaluation,
    learning,
    matching,
    profiling,
    quality,
    semantics,
)

_MODULES = (
    profiling,
    detection,
    matching,
    semantics,
    evaluation,
    quality,
    discovery,
    approximate,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}
