"""Sample tracking and lane billing for a sequencing laboratory, on Apache Spark."""

from lanewise.period import Period
from lanewise.session import build_session
from lanewise.sources.environment import Environment, load_environment
from lanewise.sources.namespaces import Sources
from lanewise.sources.reporting import ReportingArea

__all__ = [
    "Environment",
    "Period",
    "ReportingArea",
    "Sources",
    "build_session",
    "load_environment",
]
