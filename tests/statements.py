"""Look up the reference SQL that defines a job's expected output."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

from lanewise.jobs import JOBS, Job


def get_reference_sql(job: Job) -> str | None:
    """Return the constant named after the job in its sibling `_sql` module, or None if missing."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


EXACT_JOBS = [job for job in JOBS.values() if get_reference_sql(job)]
STREAMING_JOBS = [
    job for job in EXACT_JOBS if job.__module__.startswith("lanewise.streaming")
]
BATCH_JOBS = [job for job in EXACT_JOBS if job not in STREAMING_JOBS]
