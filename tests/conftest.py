from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from lanewise import build_session
from lanewise.sources.formats import FileFormat
from tests.laboratory import Laboratory
from tests.messy import generate_messy_laboratory

# Test queries are too short-lived to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the example dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def written_plans(
    monkeypatch: pytest.MonkeyPatch, capsys: pytest.CaptureFixture
) -> list[str]:
    """Capture the physical plan of every table written during the test."""
    plans, original_write = [], FileFormat.write

    def explain_and_write(
        file_format: FileFormat, df: DataFrame, *args: object
    ) -> None:
        df.explain()
        plans.append(capsys.readouterr().out)
        original_write(file_format, df, *args)

    monkeypatch.setattr(FileFormat, "write", explain_and_write)
    return plans


@pytest.fixture
def lab(tmp_path: Path) -> Laboratory:
    """Return an empty laboratory dataset for the test to populate."""
    return Laboratory(tmp_path)


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small source tables in which nearly every row is an edge case."""
    return (
        generate_messy_laboratory(tmp_path_factory.mktemp("messy"), seed=1)
        .save()
        .events
    )
