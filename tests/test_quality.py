"""Tests for the data quality checks and saved report, using tables whose metrics can be verified by hand."""

import json
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    create_clinical_dfs,
    create_df_from_tuples,
    collect_tuples,
)
from wardlight.operators.quality import checks
from wardlight.operators.quality.rules import (
    ENCOUNTER_FOREIGN_KEY,
    PATIENT_FOREIGN_KEYS,
    QualityRules,
)
from wardlight.plans.quality import REPORT_FILE, quality_report, write_quality_report
from wardlight.sources.tables import write_tables


@pytest.fixture
def clean(spark):
    """Create tables for four patients, each with a condition, an encounter and a normal A1c."""
    patients = [{"patient_id": patient_id} for patient_id in "abcd"]
    event_date = "2022-02-02"
    a1c = {
        "loinc_code": "4548-4",
        "lab_display": "Hemoglobin A1c",
        "value": 5.4,
        "effective_date": event_date,
    }

    def build_rows(key_column, **fields):
        return [
            {**patient, key_column: patient["patient_id"], **fields}
            for patient in patients
        ]

    return create_clinical_dfs(
        spark,
        patients=build_rows("patient_id", gender="other", birth_date="1999-09-09"),
        conditions=build_rows("condition_id", snomed_code="1", onset_date=event_date),
        encounters=build_rows(
            "encounter_id", encounter_class="wellness", encounter_start=event_date
        ),
        observations=build_rows("observation_id", **a1c),
    )


def get_check_result(result_df, **filters):
    (row,) = [
        row for row in result_df.collect() if filters.items() <= row.asDict().items()
    ]
    return row


def create_tables_with_orphans(spark, n_rows, n_orphans):
    conditions = spark.range(n_rows).selectExpr(
        f"if(id < {n_orphans}, 'ghost', 'a') AS patient_id"
    )
    return {
        "patients": create_df_from_tuples(spark, "patients", "patient_id", [("a",)]),
        "conditions": conditions,
    }


@pytest.mark.parametrize(
    "section",
    [checks.completeness, checks.referential_integrity, checks.duplicate_keys],
)
def test_clean_tables_pass(clean, section):
    assert {row.status for row in section(clean).collect()} == {"PASS"}


@pytest.mark.parametrize(
    ("nulls", "status"),
    [(0, "PASS"), (4, "PASS"), (5, "WARN"), (19, "WARN"), (20, "FAIL"), (100, "FAIL")],
)
def test_completeness_status_thresholds(spark, nulls, status):
    patients = spark.range(100).selectExpr(f"if(id < {nulls}, NULL, '') AS gender")
    row = get_check_result(
        checks.completeness({"patients": patients}), column_name="gender"
    )
    assert (row.null_count, row.null_pct, row.status) == (nulls, nulls, status)


def test_nan_counts_as_missing(spark):
    observations = create_df_from_tuples(
        spark, "observations", "value", [(float("nan"),), (None,), (0.0,)]
    )
    row = get_check_result(
        checks.completeness({"observations": observations}), column_name="value"
    )
    assert (row.null_count, row.null_pct) == (2, 66.67)


@pytest.mark.parametrize(
    ("rows", "status"), [(30_000, "PASS"), (200, "WARN"), (100, "FAIL")]
)
def test_single_orphan_is_counted_and_status_uses_rounded_percentage(
    spark, rows, status
):
    row = get_check_result(
        checks.referential_integrity(create_tables_with_orphans(spark, rows, 1)),
        table_name="conditions",
    )
    assert (row.orphan_records, row.status) == (1, status)


def test_grade_unrounded_warns_on_rare_orphan(spark):
    tables = create_tables_with_orphans(spark, 30_000, 1)
    rules = QualityRules(grade_unrounded=True)
    assert (
        get_check_result(
            checks.referential_integrity(tables, rules), table_name="conditions"
        ).status
        == "WARN"
    )


@pytest.mark.parametrize(
    ("parents", "orphans"), [(["a", "a"], 1), (["a", None, None], 0), ([], 2)]
)
def test_null_foreign_key_is_orphan_unless_a_parent_key_is_null(
    spark, parents, orphans
):
    tables = create_clinical_dfs(
        spark,
        patients=[{"patient_id": patient_id} for patient_id in parents],
        encounters=[{"patient_id": "a"}, {"patient_id": None}],
    )
    assert (
        get_check_result(
            checks.referential_integrity(tables), table_name="encounters"
        ).orphan_records
        == orphans
    )


def test_all_child_rows_are_orphans_when_patients_table_is_missing(clean):
    del clean["patients"]
    assert {
        row.orphan_pct for row in checks.referential_integrity(clean).collect()
    } == {100}


def test_referential_integrity_supports_encounter_foreign_key(spark, clean):
    clean["observations"] = create_df_from_tuples(
        spark, "observations", "encounter_id", [("a",), (None,), ("lost",)]
    )
    result = checks.referential_integrity(
        clean, QualityRules(foreign_keys=(*PATIENT_FOREIGN_KEYS, ENCOUNTER_FOREIGN_KEY))
    )
    assert (
        get_check_result(result, table_name="observations.encounter_id").orphan_records
        == 1
    )


@pytest.mark.parametrize(("bad", "status"), [(0, "PASS"), (1, "WARN"), (2, "FAIL")])
def test_range_status_treats_boundary_and_missing_values_as_in_range(
    spark, bad, status
):
    values = [400.01] * bad + [60.0, 400.0, None, float("nan")]
    values += [100.0] * (100 - len(values))
    rows = [("fasting GLUCOSE", value) for value in values] + [(None, 1e6)]
    result = checks.value_ranges(
        {
            "observations": create_df_from_tuples(
                spark, "observations", "lab_display value", rows
            )
        }
    )
    assert collect_tuples(result) == [("Glucose", "60–400", 100, bad, bad, status)]


def test_hemoglobin_rule_also_matches_a1c_unless_exact_labels_is_set(clean):
    a1c = ("Hemoglobin A1c", "4.0–14.0", 4, 0, 0.0, "PASS")
    assert_same_rows(
        checks.value_ranges(clean),
        [a1c, ("Hemoglobin", "7.0–18.0", 4, 4, 100.0, "FAIL")],
    )
    assert_same_rows(checks.value_ranges(clean, QualityRules(exact_labels=True)), [a1c])


def test_duplicate_count_excludes_first_row_per_key_and_treats_nulls_as_equal(spark):
    patients = create_df_from_tuples(
        spark, "patients", "patient_id", [("a",)] * 3 + [(None,)] * 2 + [("A",)]
    )
    row = get_check_result(
        checks.duplicate_keys({"patients": patients}), table_name="patients"
    )
    assert (row.duplicate_ids, row.status) == (3, "FAIL")


def test_summary_excludes_completeness_by_default(clean):
    report = checks.run_checks(clean)
    assert collect_tuples(checks.quality_summary(report)) == [(1, 0, 8)]
    assert collect_tuples(checks.quality_summary(report, checks.SECTIONS)) == [
        (1, 0, 21)
    ]


def test_missing_tables_and_columns_are_reported_without_failing_the_job(
    spark, clean, tmp_path
):
    partial_tables = {
        "patients": clean["patients"].drop("gender"),
        "encounters": clean["encounters"].select("status"),
    }
    write_tables(partial_tables, str(tmp_path / "tables"))
    result = quality_report(spark, str(tmp_path / "tables"), str(tmp_path))
    evaluated_df = result.filter("status != 'MISSING_COLUMN'").select(
        "section", "subject"
    )
    assert_same_rows(
        evaluated_df,
        [
            ("completeness", "patient_id"),
            ("completeness", "birth_date"),
            ("duplicate_keys", None),
        ],
    )
    report = json.loads((tmp_path / REPORT_FILE).read_text("utf-8"))
    missing = {"status": "MISSING_COLUMN"}
    assert report["completeness"]["patients"]["gender"] == {
        "null_count": None,
        "null_pct": None,
        **missing,
    }
    assert report["referential_integrity"]["encounters"] == missing
    assert report["duplicate_keys"]["conditions"] == missing
    assert report["row_counts"] == {"patients": 4, "encounters": 4}
    assert report["value_ranges"] == {}


def test_report_is_nested_json_and_overwrites_previous_report(clean, tmp_path):
    write_quality_report(
        checks.run_checks(clean, sections=["row_counts"]), str(tmp_path)
    )
    write_quality_report(checks.run_checks(clean), str(tmp_path), date(2025, 3, 4))
    report = json.loads((tmp_path / REPORT_FILE).read_text("utf-8"))
    assert list(report) == ["generated_at", *checks.SECTIONS]
    assert report["generated_at"] == "2025-03-04"
    passed = {"status": "PASS"}
    assert report["completeness"]["observations"]["value"] == {
        "null_count": 0,
        "null_pct": 0,
        **passed,
    }
    assert report["referential_integrity"]["conditions"] == {
        "orphan_records": 0,
        "orphan_pct": 0,
        **passed,
    }
    assert report["duplicate_keys"]["patients"] == {
        "duplicate_ids": 0,
        "status": "PASS",
    }
    assert report["value_ranges"]["Hemoglobin"] == {
        "expected_range": "7.0–18.0",
        "n_checked": 4,
        "out_of_range": 4,
        "oor_pct": 100,
        "status": "FAIL",
    }


def test_report_raises_when_directory_has_no_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        quality_report(spark, str(tmp_path))
