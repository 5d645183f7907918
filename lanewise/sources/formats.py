"""File formats configured to round-trip data losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with shared read/write options and reader-specific options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to `path`, which must not already exist."""
        df.write.save(path, self.name, partitionBy=list(partition_by), **self.options)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read `paths` with an explicit schema, returning an empty DataFrame if there are none."""
        if not paths:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return spark.range(1).select(*null_cols).limit(0)
        return spark.read.load(
            list(paths), self.name, schema, **self.options, **self.read_options
        )


PARQUET = FileFormat("parquet")

# IDs, timestamps and hex strings compress poorly with the default codec.
COMPACT_PARQUET = FileFormat("parquet", options={"compression": "zstd"})

# UTF-8 CSV with a header row. Nulls are written as empty fields and empty strings as "".
DELIMITED = FileFormat(
    "csv",
    options={
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
    read_options={
        "multiLine": "true",
        "mode": "FAILFAST",
        # The reader maps empty fields to this sentinel and the sentinel to null. With the default
        # (an empty string), a quoted "" would also be read as null.
        "nullValue": uuid.uuid4().hex,
    },
)
