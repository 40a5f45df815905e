"""Tests for running jobs, queries and streams from the CLI."""

import inspect

import pytest

from tests.support import assert_same_rows
from wardlight import __main__ as command_line
from wardlight.__main__ import main
from wardlight.operators.longitudinal.queries import care_episodes
from wardlight.plans.findings import CLINICAL_FINDINGS
from wardlight.sources.tables import read_table, read_tables


def test_cli_runs_stages_individually(spark, tmp_path, capsys):
    raw_dir, tables_dir, warehouse_dir = (
        str(tmp_path / name) for name in ("raw", "tables", "warehouse")
    )
    main(["synthesize", "12", raw_dir, "--seed", "3"])
    main(["parse", raw_dir, tables_dir, "--strict"])
    main(["quality", tables_dir, str(tmp_path / "report")])
    main(["load", tables_dir, warehouse_dir, "--buckets", "2"])
    main(["findings", warehouse_dir, str(tmp_path / "findings")])
    assert "condition_prevalence" in capsys.readouterr().out
    assert (
        read_tables(spark, str(tmp_path / "findings")).keys()
        == CLINICAL_FINDINGS.keys()
    )


def test_command_arguments_match_job_signatures():
    for job, parameters in command_line._JOBS.values():
        inspect.signature(job).bind(
            "spark", **dict.fromkeys(name.lstrip("-") for name in parameters.split())
        )


def test_query_command_saves_results(spark, awkward_dir, tmp_path):
    main(["query", "care_episodes", awkward_dir, "--save-in", str(tmp_path)])
    assert_same_rows(
        read_tables(spark, str(tmp_path))["care_episodes"],
        care_episodes(spark, awkward_dir),
    )


def test_stream_command_processes_available_data_and_stops(
    spark, awkward_dir, tmp_path, capsys
):
    read_table(spark, awkward_dir, "lab_feed").write.parquet(str(tmp_path / "inbox"))
    main(
        [
            "stream",
            "alerts",
            str(tmp_path / "inbox"),
            str(tmp_path / "job"),
            awkward_dir,
        ]
    )
    assert "high" in capsys.readouterr().out


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "Patients by race and gender" in capsys.readouterr().out
