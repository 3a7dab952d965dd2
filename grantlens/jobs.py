"""Job registry. A job is a public function whose first two parameters are `spark` and `input_dir`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from grantlens.plans import (
    audits,
    history,
    loading,
    mining,
    models,
    reports,
    roles,
    snapshots,
    usage,
)
from grantlens.streaming import (
    alerts,
    dormancy,
    first_use,
    ingest,
    sessions,
    upkeep,
    windows,
)

_BATCH_MODULES = (
    snapshots,
    loading,
    audits,
    reports,
    roles,
    mining,
    history,
    usage,
    models,
)
_STREAMING_MODULES = (ingest, alerts, dormancy, windows, sessions, first_use, upkeep)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS = discover_jobs(*_BATCH_MODULES, *_STREAMING_MODULES)
