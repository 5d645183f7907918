"""Resolve source tables by logical name, so that jobs run unchanged in any environment."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from lanewise.session import apply_runtime_defaults
from lanewise.sources.environment import Site, resolve_environment
from lanewise.sources.files import Folder
from lanewise.sources.reporting import ReportingArea, parquet_relation
from lanewise.sources.schemas import NAMESPACE_BY_TABLE, NORMALISED_SCHEMAS, SCHEMAS
from lanewise.sources.snapshots import NotPublishedError, Snapshot

_CATALOG_PREFIX = "catalog:"
_LANDED_PREFIX = "landed:"

_NOT_FOUND_ERRORS = {
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
}

# Maps each declared type to the other source types that can be safely cast to it.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


class SourceError(Exception):
    """Raised when a source table is missing or does not match its declared schema."""


class Sources:
    """An environment's source tables, accessed by name: `sources["studies"]`.

    Each table is loaded and validated against its declared schema on first access. Its files are
    listed only once, so all steps of a job see the same rows even as new files arrive.
    """

    def __init__(
        self, spark: SparkSession, site: Site, schemas: Mapping[str, str] = SCHEMAS
    ) -> None:
        apply_runtime_defaults(spark)
        self.spark = spark
        self._environment = resolve_environment(site)
        self._schemas = schemas
        self._opened: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    @classmethod
    def normalised(cls, spark: SparkSession, site: Site) -> Sources:
        """Return file or catalog sources that use the source databases' normalized schemas."""
        environment = resolve_environment(site)
        return cls(
            spark, replace(environment, **environment.normalised), NORMALISED_SCHEMAS
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._replaced:
            return self._replaced[table]
        if table not in self._opened:
            self._opened[table] = conform_to_schema(
                self._open(table), table, self._schemas
            )
        return self._opened[table]

    def require(self, tables: Iterable[str]) -> None:
        """Load and validate tables up front, in parallel because file listing is slow."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.__getitem__), table
                )
                for table in tables
                if table not in self._opened | self._replaced
            ]
        for future in futures:
            future.result()

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, e.g. with a streaming micro-batch."""
        sources = copy(self)
        sources._replaced = {**self._replaced, **tables}
        return sources

    def stream(self, table: str, max_bytes_per_batch: int) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up new files as they arrive."""
        location = self._location(table)
        if location.startswith(_LANDED_PREFIX):
            raise SourceError(
                f"Landed tables are replaced whole, so {table} cannot be streamed"
            )
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
        if location.startswith(_CATALOG_PREFIX):
            df = reader.table(f"{location.removeprefix(_CATALOG_PREFIX)}.{table}")
        else:
            name = f"{table}.parquet"
            if Folder(self.spark, location).has_file(name):
                # File streams require a directory or glob, so wrap a single file name in a glob.
                name = f"{{{name}}}"
            df = reader.schema(self._open(table).schema).parquet(f"{location}/{name}")
        return conform_to_schema(df, table)

    def register_views(self) -> None:
        """Register every source table as a temporary view under its logical name."""
        self.require(SCHEMAS)
        for table in SCHEMAS:
            self[table].createOrReplaceTempView(table)

    def query(self, table: str) -> str:
        """Return session-independent SQL that reads a table with its declared schema."""
        location = self._location(table)
        if location.startswith(_CATALOG_PREFIX):
            relation = f"{location.removeprefix(_CATALOG_PREFIX)}.{table}"
        elif location.startswith(_LANDED_PREFIX):
            relation = parquet_relation(self._landed(table).path)
        else:
            relation = parquet_relation(f"{location}/{table}.parquet")
        columns = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self[table].dtypes
        )
        return f"SELECT {', '.join(columns)} FROM {relation}"

    def _landed(self, table: str) -> Snapshot:
        landing_env = replace(
            self._environment,
            reporting=self._location(table).removeprefix(_LANDED_PREFIX),
        )
        return ReportingArea(self.spark, landing_env).landed(table).current()

    def _location(self, table: str) -> str:
        return getattr(self._environment, NAMESPACE_BY_TABLE[table]).rstrip("/")

    def _open(self, table: str) -> DataFrame:
        location = self._location(table)
        try:
            if location.startswith(_CATALOG_PREFIX):
                return self.spark.table(
                    f"{location.removeprefix(_CATALOG_PREFIX)}.{table}"
                )
            if location.startswith(_LANDED_PREFIX):
                return self._landed(table).rows
            return self.spark.read.parquet(f"{location}/{table}.parquet")
        except (AnalysisException, NotPublishedError) as error:
            if (
                isinstance(error, AnalysisException)
                and error.getCondition() not in _NOT_FOUND_ERRORS
            ):
                raise
            message = (
                f"Table {NAMESPACE_BY_TABLE[table]}.{table} is missing from {location}"
            )
            raise SourceError(message) from error


def conform_to_schema(
    df: DataFrame, table: str, schemas: Mapping[str, str] = SCHEMAS
) -> DataFrame:
    """Cast a DataFrame to the table's declared schema, raising `SourceError` if incompatible."""
    expected_schema = StructType.fromDDL(schemas[table])
    if df.schema.simpleString() == expected_schema.simpleString():
        return df
    mismatches = _find_schema_mismatches(
        df.schema, expected_schema, f"{NAMESPACE_BY_TABLE[table]}.{table}"
    )
    if mismatches:
        raise SourceError("; ".join(mismatches))
    return df.to(expected_schema)


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: str
) -> list[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        mismatches = []
        for field in expected:
            field_path = f"{path}.{field.name}"
            if field.name in actual_types:
                mismatches += _find_schema_mismatches(
                    actual_types[field.name], field.dataType, field_path
                )
            else:
                mismatches.append(f"Column {field_path} is missing")
        return mismatches
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_schema_mismatches(actual.elementType, expected.elementType, path)
    actual_type = actual.simpleString()
    expected_type = expected.simpleString()
    if actual_type == expected_type or actual_type in _COMPATIBLE_TYPES.get(
        expected_type, ()
    ):
        return []
    return [f"Column {path} is {actual_type}, but must be {expected_type}"]
