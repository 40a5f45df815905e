"""Tests for the parse stage, full batch runs and resuming after interruption. The malformed lines are synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_bundle_json, collect_tuples
from wardlight.plans.batch import run_batch
from wardlight.plans.findings import ANALYST_QUERIES, CLINICAL_FINDINGS
from wardlight.plans.parse import (
    MalformedBundleError,
    parse_bundle_files,
    parse_exported_files,
)
from wardlight.schemas import CLINICAL_TABLES
from wardlight.sources.bundles import write_bundles
from wardlight.sources.synthetic import generate_synthetic_bundles
from wardlight.sources.tables import read_tables

STAGES = ["parse", "quality", "load", "findings"]


class SimulatedInterruption(Exception):
    pass


def interrupt_at(target_step):
    def on_progress(step):
        if step == target_step:
            raise SimulatedInterruption

    return on_progress


def patient(name):
    return {"resourceType": "Patient", "id": name}


def collect_patient_ids(tables):
    return sorted(row.patient_id for row in tables["patients"].collect())


def collect_output_tables(output):
    stored_tables = {
        f"{folder}/{name}": df
        for folder in ("tables", "quality", "findings", "analyst_queries")
        for name, df in read_tables(output.spark, output.folder(folder)).items()
    }
    return {
        name: collect_tuples(df)
        for name, df in (stored_tables | output.warehouse().clinical_tables()).items()
    }


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_bundles(
        generate_synthetic_bundles(spark, 40, partitions=2),
        str(tmp_path_factory.mktemp("source")),
    )


@pytest.fixture(scope="module")
def unbroken(spark, source, tmp_path_factory):
    return run_batch(spark, source, str(tmp_path_factory.mktemp("unbroken")))


def test_parse_skips_blank_lines_and_quarantines_malformed_lines(spark, tmp_path):
    file = tmp_path / "delivery.ndjson"
    file.write_text(
        "\r\n".join(
            [
                make_bundle_json(patient("a")),
                "",
                "  ",
                '{"entry": [',
                "[]",
                make_bundle_json(patient("b")),
            ]
        )
    )
    parse_bundle_files(spark, str(file), str(tmp_path / "tables"))
    tables = read_tables(spark, str(tmp_path / "tables"))
    assert collect_patient_ids(tables) == ["a", "b"]
    assert_same_rows(
        tables["malformed_lines"],
        [(f"file:{file}", '{"entry": ['), (f"file:{file}", "[]")],
    )
    assert all(tables[table.name].schema == table.schema for table in CLINICAL_TABLES)


def test_parse_accepts_directories_globs_and_gzip_and_overwrites_only_its_tables(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "tables"
    (input_dir / "older").mkdir(parents=True)
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("kept")
    (input_dir / "one.ndjson").write_text(make_bundle_json(patient("a")))
    (input_dir / "older" / "two.ndjson.gz").write_bytes(
        gzip.compress(make_bundle_json(patient("b")).encode())
    )
    assert collect_patient_ids(
        parse_bundle_files(spark, str(input_dir), str(output_dir))
    ) == ["a", "b"]
    assert collect_patient_ids(
        parse_bundle_files(spark, f"{input_dir}/*.ndjson", str(output_dir))
    ) == ["a"]
    assert (output_dir / "notes.txt").read_text() == "kept"


def test_strict_parse_raises_before_writing_output(spark, tmp_path):
    (tmp_path / "delivery").write_text(make_bundle_json(patient("a")) + "\ncut off")
    with pytest.raises(MalformedBundleError, match="delivery"):
        parse_bundle_files(
            spark, str(tmp_path / "delivery"), str(tmp_path / "tables"), strict=True
        )
    assert not (tmp_path / "tables").exists()


@pytest.mark.parametrize("job", [parse_bundle_files, parse_exported_files, run_batch])
@pytest.mark.parametrize("name", ["absent", "empty"])
def test_raises_on_missing_input(spark, tmp_path, job, name):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / name), str(tmp_path / "out"))


def test_resolves_references_per_document_and_reports_unreadable_files(spark, tmp_path):
    def make_observation_entry(name, subject):
        references = {
            "subject": {"reference": subject},
            "encounter": {"reference": "urn:uuid:visit"},
        }
        return {"resource": {"resourceType": "Observation", "id": name, **references}}

    entries = [
        make_observation_entry("early", "urn:uuid:1"),
        {"fullUrl": "urn:uuid:1", "resource": patient("first")},
        {"fullUrl": "urn:uuid:1", "resource": patient("second")},
        {"fullUrl": "urn:uuid:2"},
        {
            "fullUrl": "urn:uuid:visit",
            "resource": {"resourceType": "Encounter", "id": "v"},
        },
        make_observation_entry("no id", "urn:uuid:2"),
        make_observation_entry("plain", "Patient/x"),
    ]
    documents = {
        "whole.json": json.dumps({"entry": entries}, indent=2),
        "other file.json": json.dumps(
            {"entry": [make_observation_entry("elsewhere", "urn:uuid:1")]}, indent=2
        ),
        "cut.json": '{\n"entry": [',
        "blank.json": " ",
        "empty.json": "",
    }
    (tmp_path / "export").mkdir()
    for name, text in documents.items():
        (tmp_path / "export" / name).write_text(text)
    tables = parse_exported_files(
        spark, str(tmp_path / "export"), str(tmp_path / "tables")
    )
    assert_same_rows(
        tables["observations"].select("observation_id", "patient_id", "encounter_id"),
        [
            ("early", "first", "v"),
            ("no id", None, "v"),
            ("plain", "x", "v"),
            ("elsewhere", "urn:uuid:1", "urn:uuid:visit"),
        ],
    )
    unreadable_files = [
        Path(row.source_file).name for row in tables["unreadable_files"].collect()
    ]
    assert sorted(unreadable_files) == ["blank.json", "cut.json", "empty.json"]


def test_batch_loads_and_reports_despite_failed_quality_check(unbroken):
    report = json.loads(
        Path(unbroken.folder("quality"), "quality_report.json").read_text("utf-8")
    )
    assert report["value_ranges"]["Hemoglobin"]["status"] == "FAIL"
    assert (
        report["row_counts"]["patients"]
        == unbroken.warehouse().table("v_patient_summary").count()
        == 40
    )
    for folder, names in (
        ("findings", CLINICAL_FINDINGS),
        ("analyst_queries", ANALYST_QUERIES),
    ):
        assert not any(unbroken.table(folder, name).isEmpty() for name in names)


@pytest.mark.parametrize("point", ["parse", "quality", "load encounters", "findings"])
def test_resume_runs_remaining_stages_and_matches_uninterrupted_run(
    spark, source, unbroken, tmp_path, point
):
    with pytest.raises(SimulatedInterruption):
        run_batch(spark, source, str(tmp_path), progress=interrupt_at(point))
    steps = []
    resumed = run_batch(
        spark, source, str(tmp_path), resume=True, progress=steps.append
    )
    assert [step for step in steps if step in STAGES] == STAGES[
        STAGES.index(point.split()[0]) :
    ]
    actual = collect_output_tables(resumed)
    expected = collect_output_tables(unbroken)
    assert actual.keys() == expected.keys()
    for name in expected:
        assert_same_rows(actual[name], expected[name])


def test_resume_overwrites_previous_output_when_input_changes(spark, tmp_path):
    file = tmp_path / "delivery"
    output_dir = str(tmp_path / "out")
    for patient_ids in (["a"], ["b", "c"]):
        file.write_text(make_bundle_json(*map(patient, patient_ids)))
        output = run_batch(spark, str(file), output_dir, resume=True)
        assert collect_patient_ids(output.warehouse().clinical_tables()) == patient_ids


def test_resume_raises_on_missing_stage_input(spark, source, tmp_path):
    with pytest.raises(SimulatedInterruption):
        run_batch(
            spark, source, str(tmp_path / "whole"), progress=interrupt_at("quality")
        )
    (tmp_path / "_journal.json").write_text(
        (tmp_path / "whole" / "_journal.json").read_text()
    )
    with pytest.raises(FileNotFoundError):
        run_batch(spark, source, str(tmp_path), resume=True)


def test_parses_exported_files_with_underscore_or_dot_prefix(spark, tmp_path):
    source = tmp_path / "exported 100%"
    names = [
        "_b.json",
        ".c d.json",
        "_metadata.json",
        "inner/_e%20.json",
        "_temporary/_unfinished.json",
    ]
    for name in names:
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_text(make_bundle_json(patient(name)))
    (source / "_SUCCESS").touch()
    (source / "_empty.json").touch()
    tables = parse_exported_files(spark, str(source), str(tmp_path / "tables"))
    assert collect_patient_ids(tables) == sorted(names[:-1])
    assert [
        row.source_file.rsplit("/", 1)[-1]
        for row in tables["unreadable_files"].collect()
    ] == ["_empty.json"]


def test_batch_over_exported_files_resumes_after_parse_stage(spark, tmp_path):
    source = tmp_path / "exported"
    output_dir = str(tmp_path / "out")
    steps = []
    source.mkdir()
    for name in ("a", "_b"):
        (source / f"{name}.json").write_text(
            json.dumps(json.loads(make_bundle_json(patient(name))), indent=2)
        )
    with pytest.raises(SimulatedInterruption):
        run_batch(
            spark,
            str(source),
            output_dir,
            documents=True,
            progress=interrupt_at("quality"),
        )
    resumed = run_batch(
        spark,
        str(source),
        output_dir,
        documents=True,
        resume=True,
        progress=steps.append,
    )
    assert "parse" not in steps and collect_patient_ids(
        resumed.warehouse().clinical_tables()
    ) == ["_b", "a"]
