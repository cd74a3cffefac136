"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from faremill.plans import (
    baselines,
    evaluation,
    exploration,
    fare_job,
    feeding,
    ingestion,
    inspection,
    preparation,
    quality,
    recovery,
    scoring,
    training,
    trial_logs,
    tuning,
    upkeep,
)
from faremill.streaming import jobs as streams

Job = Callable[..., DataFrame]

# Modules that define jobs, in pipeline order.
discover_jobs = (
    fare_job,
    ingestion,
    quality,
    preparation,
    exploration,
    upkeep,
    feeding,
    tuning,
    trial_logs,
    training,
    baselines,
    recovery,
    scoring,
    evaluation,
    inspection,
    streams,
)


def get_job_summary() -> dict[str, Job]:
    """Return jobs by name: public functions in the job modules whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for module in discover_jobs
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
