"""Tests for the command-line interface."""

import pytest

from lanewise.cli import main
from lanewise.jobs import JOBS
from tests.comparison import sorted_rows


@pytest.fixture
def options(spark, lab, tmp_path):
    """Return CLI options that select a single-sample dataset through a settings file."""
    study = lab.study("Reef")
    sample = lab.sample("1", study, "PL1", supplier_name="Tube A")
    lab.event("sample_manifest.updated", "2020-01-02", sample=sample, study=study)
    site = lab.save()
    settings_path = tmp_path / "environments.toml"
    lines = [
        f"{name} = '{getattr(site, name)}'"
        for name in ("events", "warehouse", "reporting")
    ]
    settings_path.write_text("\n".join(["[test]", *lines]))
    return [
        "--settings",
        str(settings_path),
        "--env",
        "test",
        "--as-of",
        "2021-01-01 12:00",
    ]


def test_every_job_is_listed_with_a_summary(capsys):
    main(["jobs"])

    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, summary in lines if summary.endswith(".")] == list(JOBS)


def test_run_applies_setting_and_writes_parquet(spark, options, tmp_path):
    output_path = str(tmp_path / "found")

    main(
        [
            "run",
            "sample_search",
            "--set",
            "supplier_name=TUBE A",
            "--output",
            output_path,
            *options,
        ]
    )

    assert sorted_rows(spark.read.parquet(output_path), "plates") == [("PL1",)]


@pytest.mark.parametrize(
    ("setting", "message"),
    [
        ("days=3", "its settings: patience_days"),
        ("patience_days=long", "not a valid value"),
    ],
)
def test_invalid_setting_exits_with_error_message(capsys, setting, message):
    with pytest.raises(SystemExit):
        main(["run", "stalled_samples", "--data", "/nowhere", "--set", setting])

    assert message in capsys.readouterr().err
