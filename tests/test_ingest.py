"""Tests for ingestion from normalised files and Spark's bundled in-memory Derby database."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from lanewise.sources.database import Database, read_table
from tests.comparison import sorted_rows


@pytest.fixture
def url(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_skewed_ids_are_read_exactly_once_into_balanced_partitions(spark, url):
    ids = [-(2**63), *range(1000), *range(10**12, 10**12 + 7000, 7), 2**63 - 1, None]
    spark.createDataFrame([(row_id,) for row_id in ids], "id long").write.jdbc(
        url, "spread"
    )

    df = read_table(spark, Database(url, readers=8), "spread", "id")

    assert sorted_rows(df) == [(None,), *((row_id,) for row_id in ids[:-1])]
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.6 * len(ids) / 8


def test_rows_with_null_key_are_partitioned_by_next_key(spark, url):
    rows = [(None if n % 3 == 0 else n, n // 10) for n in range(3000)] + [(None, None)]
    spark.createDataFrame(rows, "loading long, run long").write.jdbc(url, "products")

    df = read_table(spark, Database(url, readers=8), "products", "loading", "run")

    assert sorted(sorted_rows(df), key=str) == sorted(rows, key=str)
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.6 * len(rows) / 8


@pytest.mark.parametrize("ids", [[], [5], [5] * 9, [None], [1, 2]])
def test_reads_tables_with_fewer_keys_than_readers(spark, url, ids):
    rows = [(row_id,) for row_id in ids]
    spark.createDataFrame(rows, "id long").write.jdbc(url, "few")

    database = Database(url, tables={"renamed": "few"})

    assert sorted_rows(read_table(spark, database, "renamed", "id")) == rows


def normalised(sources):
    """Convert the source tables to the normalised schema of the laboratory databases."""

    def get_lookup_table(kind, *columns):
        entries_df = sources["type_dictionary"].where(F.col("kind") == kind)
        return entries_df.select("type_id", "type_name").toDF(*columns)

    row_id = F.monotonically_increasing_id()
    products_df = sources["iseq_product_metrics"]
    runs_df = sources["iseq_run"]
    locations_df = products_df.select(
        "id_iseq_product", F.explode("irods_root_collections")
    )
    lanes_df = runs_df.select("id_run", F.inline("lanes"))
    return {
        "events": sources["lab_events"]
        .drop("event_metadata")
        .withColumnRenamed("event_id", "id"),
        "event_types": get_lookup_table("event_type", "id", "key"),
        "metadata": sources["lab_events"]
        .select("event_id", F.inline("event_metadata"))
        .toDF("event_id", "key", "value")
        .withColumn("id", row_id),
        "roles": sources["event_roles"].withColumn("id", row_id),
        "role_types": get_lookup_table("role_type", "id", "key"),
        "subjects": sources["event_subjects"].toDF("id", "uuid", "friendly_name"),
        "study": sources["studies"].withColumnRenamed("study_name", "name"),
        "sample": sources["lab_samples"].withColumnRenamed("sample_name", "name"),
        "stock_resource": sources["stock_resource"],
        "qc_result": sources["qc_result"],
        "iseq_flowcell": sources["iseq_flowcell"],
        "iseq_product_metrics": products_df.drop(
            "irods_root_collections"
        ).withColumnRenamed("lane_position", "position"),
        "seq_product_irods_locations": locations_df.toDF(
            "id_product", "irods_root_collection"
        ).withColumn("id", row_id),
        "iseq_run": runs_df.drop("lanes", "run_parameters_xml"),
        "iseq_run_info": runs_df.select("id_run", "run_parameters_xml").dropna(),
        "iseq_run_lane_metrics": lanes_df.withColumnRenamed(
            "lane_position", "position"
        ),
        "iseq_run_status": sources["iseq_run_status"].withColumnRenamed(
            "status_date", "date"
        ),
        "iseq_run_status_dict": get_lookup_table(
            "run_status", "id_run_status_dict", "description"
        ),
    }


def normalize_for_comparison(df):
    """Return sorted row strings. Databases preserve neither array order nor empty versus null."""
    array_columns = {
        name: F.when(F.size(name) > 0, F.sort_array(name))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    return sorted(map(str, df.withColumns(array_columns).collect()))
