"""Nightly report refreshes, a listing of published versions, and a crash recovery drill."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.period import DEFAULT_PERIOD, Period
from lanewise.plans.plate_report import PER_PLATE_REFRESH
from lanewise.plans.refresh import Refresh, Workspace, open_workspace, rehearsal_site
from lanewise.plans.sample_report import PER_SAMPLE_REFRESH
from lanewise.sources.environment import Site
from lanewise.sources.reporting import ReportingArea

logger = logging.getLogger(__name__)

# Refresh the plate report first because the dashboard extract depends on it.
NIGHTLY_REFRESHES = (PER_PLATE_REFRESH, PER_SAMPLE_REFRESH)


def run_refreshes(
    spark: SparkSession,
    site: Site,
    period: Period = DEFAULT_PERIOD,
    refreshes: Sequence[Refresh] = NIGHTLY_REFRESHES,
) -> DataFrame:
    """Run the refreshes in order and return the run log.

    The reports are independent, so a failed refresh does not block the rest; errors are raised
    together at the end. Rerun this job to recover from a failure or an interruption.
    """
    failures = []
    with open_workspace(spark, site, period) as workspace:
        for refresh in refreshes:
            try:
                refresh.run(workspace)
            except Exception as exc:
                logger.exception(
                    "%s failed; its previous table stays in place", refresh.name
                )
                failures.append(exc)
    if failures:
        raise ExceptionGroup("Not every report was refreshed", failures)
    return workspace.area.run_log().read()


def published_versions(spark: SparkSession, site: Site) -> DataFrame:
    """List the directory of every published version of each report, quarantine and landing table.

    Consumers outside Spark read the version marked `is_current`; others may be expired once unused.
    """
    tables = ReportingArea(spark, site).snapshot_tables()
    histories = {name: table.history() for name, table in tables.items()}
    return spark.createDataFrame(
        [
            (name, snapshot.version, snapshot is history[-1], snapshot.path)
            for name, history in histories.items()
            for snapshot in history
        ],
        "output string, version int, is_current boolean, location string",
    )


def nightly_refresh_run_log(
    spark: SparkSession, site: Site, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Simulate a nightly run whose last refresh is killed and restarted, and return the run log.

    The drill reads the site's sources but writes to an empty, isolated reporting area. Its log
    should show the killed run, whose end time stays null, between two completed runs.
    """
    drill_site = rehearsal_site(spark, site)
    *earlier, last = NIGHTLY_REFRESHES
    with suppress(_SimulatedKill):
        run_refreshes(
            spark, drill_site, period, [*earlier, replace(last, build=_simulate_kill)]
        )
    return run_refreshes(spark, drill_site, period, [last]).select(
        F.col("id").alias("run_id"),
        F.col("name").alias("job_name"),
        F.col("end_time").isNotNull().alias("finished"),
        "published_rows",
    )


class _SimulatedKill(BaseException):
    """Simulates a kill signal by bypassing `except Exception` handlers."""


def _simulate_kill(workspace: Workspace) -> NoReturn:
    raise _SimulatedKill
