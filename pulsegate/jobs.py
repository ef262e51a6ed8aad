"""Job registry, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pulsegate.plans import (
    evaluation,
    ingest,
    preparation,
    quality,
    release,
    serving,
    tracking,
    training,
)
from pulsegate.streaming import exports, runs, submissions

BATCH_MODULES = (
    ingest,
    quality,
    preparation,
    training,
    release,
    evaluation,
    serving,
    tracking,
)
JOB_MODULES = (*BATCH_MODULES, exports, submissions, runs)

# Register every public function defined in `JOB_MODULES` that has a `data_dir` parameter.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
