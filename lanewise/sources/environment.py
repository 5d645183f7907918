"""Per-environment settings that map logical namespaces to physical locations."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from lanewise.sources.database import Database


@dataclass(frozen=True)
class Environment:
    """Data locations for one environment, such as test or production.

    Attributes:
        events: Location of the event log tables: a directory containing `<table>.parquet` for
            each, `catalog:<database>`, or `landed:<reporting directory>` for ingested copies.
        warehouse: Location of the warehouse tables, in the same format.
        reporting: Directory for stored reports, exports and the run log. If unset, each job
            writes to a new subdirectory of the session's shared directory.
        view_database: Catalog database for persistent views, including one per stored report.
        databases: The source database of each namespace, used by ingestion jobs.
        normalised: For each namespace, a directory or catalog database containing its tables in
            the source database's normalized schema. Defaults to the namespace's own location.
        exports: The fixed directory of each export. Defaults to `exports/<name>` under `reporting`.
    """

    events: str
    warehouse: str
    reporting: str | None = None
    view_database: str | None = None
    databases: Mapping[str, Database] = field(default_factory=dict)
    normalised: Mapping[str, str] = field(default_factory=dict)
    exports: Mapping[str, str] = field(default_factory=dict)


# Jobs accept either an Environment or a single directory containing all source tables.
Site = Environment | str | os.PathLike


def resolve_environment(site: Site) -> Environment:
    """Resolve a job's `site` argument to an `Environment`."""
    if isinstance(site, Environment):
        return site
    return Environment(events=os.fspath(site), warehouse=os.fspath(site))


def load_environment(settings_file: str | os.PathLike, name: str) -> Environment:
    """Load the named environment from a TOML file with one table per environment."""
    with open(settings_file, "rb") as stream:
        environments = tomllib.load(stream)
    if name not in environments:
        available = ", ".join(sorted(environments))
        raise ValueError(
            f"{settings_file} has no environment '{name}'; it has: {available}"
        )
    settings = dict(environments[name])
    try:
        databases = {
            namespace: Database(**connection)
            for namespace, connection in settings.pop("databases", {}).items()
        }
        return Environment(**settings, databases=databases)
    except TypeError as error:
        raise ValueError(
            f"Environment '{name}' of {settings_file} is invalid: {error}"
        ) from error
