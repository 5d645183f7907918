"""Tests for environment settings and source namespaces."""

import pytest
from pyspark.sql import functions as F

from lanewise import Environment, Sources, load_environment
from lanewise.plans.lineage import sample_search
from lanewise.sources.namespaces import SourceError, conform_to_schema
from tests.comparison import sorted_rows

# The host and username are dummy test values.
SETTINGS = """
[test]
events = "/data/test/events"
warehouse = "catalog:test_warehouse"
reporting = "/data/test/reporting"

[test.databases.warehouse]
url = "jdbc:mysql://db.example.org/warehouse"
properties = { user = "reader" }
password_variable = "WAREHOUSE_PASSWORD"
"""


def test_loads_settings_by_environment_name(tmp_path, monkeypatch):
    config_path = tmp_path / "environments.toml"
    config_path.write_text(SETTINGS)
    # The password is a dummy test value.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "not-a-secret")

    env = load_environment(config_path, "test")

    assert env.warehouse == "catalog:test_warehouse"
    properties = env.databases["warehouse"].connection_properties()
    assert (properties["user"], properties["password"]) == ("reader", "not-a-secret")
    assert "not-a-secret" not in repr(env)
    with pytest.raises(ValueError, match="no environment 'live'; it has: test"):
        load_environment(config_path, "live")


def test_error_reports_misspelled_setting(tmp_path):
    config_path = tmp_path / "environments.toml"
    config_path.write_text(SETTINGS.replace("reporting =", "reports ="))

    with pytest.raises(ValueError, match="'test' .* is invalid: .* 'reports'"):
        load_environment(config_path, "test")


def test_catalog_and_file_sources_produce_same_rows(spark, messy_tables):
    spark.sql("CREATE DATABASE IF NOT EXISTS bound")
    for table in ("lab_samples", "stock_resource"):
        spark.catalog.createTable(f"bound.{table}", f"{messy_tables}/{table}.parquet")
    env = Environment(events="/nowhere", warehouse="catalog:bound")

    actual_df = sample_search(spark, env, "NÉGATIVE CONTROL")

    assert sorted_rows(actual_df) == sorted_rows(sample_search(spark, messy_tables))


@pytest.mark.parametrize("location", ["/nowhere", "catalog:default", "landed:/nowhere"])
def test_error_reports_missing_table(spark, location):
    with pytest.raises(
        SourceError, match=f"warehouse.studies is missing from {location}"
    ):
        Sources(spark, location)["studies"]


def test_error_reports_missing_columns_and_type_mismatches(spark, messy_tables):
    runs_df = (
        Sources(spark, messy_tables)["iseq_run"]
        .drop("rp__workflow_type")
        .withColumn("id_run", F.lit("7"))
        .withColumn(
            "lanes", F.transform("lanes", lambda lane: lane.dropFields("qc_seq"))
        )
    )

    with pytest.raises(SourceError) as exc_info:
        conform_to_schema(runs_df, "iseq_run")

    assert str(exc_info.value).split("; ") == [
        "Column warehouse.iseq_run.id_run is string, but must be bigint",
        "Column warehouse.iseq_run.rp__workflow_type is missing",
        "Column warehouse.iseq_run.lanes.qc_seq is missing",
    ]


def test_narrower_types_and_extra_columns_are_accepted(spark):
    source_df = spark.createDataFrame(
        [("sample", "unused", "role_type", 1)],
        "type_name string, note string, KIND string, type_id int",
    )

    actual_df = conform_to_schema(source_df, "type_dictionary")

    assert actual_df.dtypes == [
        ("type_id", "bigint"),
        ("kind", "string"),
        ("type_name", "string"),
    ]
    assert sorted_rows(actual_df) == [(1, "role_type", "sample")]
