"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lanewise.models import forecasts, journeys
from lanewise.plans import (
    billing,
    estimates,
    event_log,
    explanations,
    finance,
    handover,
    ingest,
    ledger,
    lineage,
    milestone_table,
    nightly,
    plate_report,
    progress,
    quality,
    runs,
    sample_flowcell,
    sample_report,
    studies,
    tracing,
    views,
)
from lanewise.streaming import boards, feeds, lab_work

Job = Callable[..., DataFrame]

_MODULES = (
    nightly,
    sample_report,
    plate_report,
    sample_flowcell,
    billing,
    views,
    handover,
    ledger,
    explanations,
    finance,
    runs,
    event_log,
    milestone_table,
    lineage,
    studies,
    progress,
    tracing,
    estimates,
    quality,
    ingest,
    boards,
    feeds,
    lab_work,
    forecasts,
    journeys,
)

# Register every public function in these modules with signature `(spark, site, ...) -> DataFrame`.
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "site"]
    and inspect.signature(function).return_annotation == "DataFrame"
}
