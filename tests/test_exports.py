"""Tests for bundle exports, synthetic bundle generation and the de-identified extract."""

import hashlib
import hmac
import json
import math
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, run_sql, collect_tuples
from wardlight.functions.numbers import nan_to_null
from wardlight.operators.ingest.encode import build_patient_bundles
from wardlight.operators.population.privacy import Pseudonyms
from wardlight.operators.quality.checks import run_checks
from wardlight.operators.quality.rules import (
    ENCOUNTER_FOREIGN_KEY,
    PATIENT_FOREIGN_KEYS,
    QualityRules,
)
from wardlight.plans import exports
from wardlight.plans.parse import parse_bundle_files
from wardlight.scaling.skew import HOT_ROWS_SETTING
from wardlight.schemas import CLINICAL_TABLES
from wardlight.session import session_settings
from wardlight.sources.synthetic import DIAGNOSES, generate_synthetic_bundles
from wardlight.sources.tables import read_clinical, read_tables
from wardlight.specification import load_sql
from wardlight.vocabulary import CORE_LABS

# Dummy secret, used only in tests.
SECRET = "not-a-real-secret"


def read_exported_bundles(output_dir):
    contents = [
        file.read_text("utf-8") for file in Path(output_dir).rglob("part-*.txt")
    ]
    return [json.loads(line) for text in contents for line in text.split("\n") if line]


def compute_expected_pseudonym(secret, message):
    return hmac.new(secret.encode(), message.encode(), hashlib.sha256).hexdigest()


def test_exported_bundles_round_trip(spark, any_dir, tmp_path):
    exports.export_patient_bundles(spark, any_dir, str(tmp_path / "out"))
    parsed_tables = parse_bundle_files(
        spark, str(tmp_path / "out"), str(tmp_path / "tables"), strict=True
    )
    source_tables = read_clinical(spark, any_dir)
    source_tables["observations"] = source_tables["observations"].withColumn(
        "value", nan_to_null("value")
    )
    for name, df in source_tables.items():
        assert_same_rows(parsed_tables[name], df.where("patient_id IS NOT NULL"))


def test_export_splits_bundles_only_above_max_resources(spark, any_dir, tmp_path):
    report_df = exports.export_patient_bundles(
        spark, any_dir, str(tmp_path), max_resources=45
    )
    type_counts, bundle_sizes = {}, {}
    for bundle in read_exported_bundles(tmp_path):
        resources = [entry["resource"] for entry in bundle["entry"]]
        (patient_ref,) = {
            r["subject"]["reference"] if "subject" in r else f"Patient/{r['id']}"
            for r in resources
        }
        assert (bundle["resourceType"], bundle["type"]) == ("Bundle", "collection")
        assert not any(
            token in json.dumps(bundle) for token in (": null", ": {}", ": []", '"NaN"')
        )
        type_counts.setdefault(patient_ref, Counter()).update(
            resource["resourceType"] for resource in resources
        )
        bundle_sizes.setdefault(patient_ref, []).append(len(resources))
    assert all(
        max(sizes) <= 45 and len(sizes) == math.ceil(sum(sizes) / 45)
        for sizes in bundle_sizes.values()
    )
    expected = [
        (
            patient_ref.removeprefix("Patient/"),
            *[
                type_counts[patient_ref][table.resource_type]
                for table in CLINICAL_TABLES
            ],
            len(sizes),
            max(sizes),
        )
        for patient_ref, sizes in bundle_sizes.items()
    ]
    assert_same_rows(report_df, expected)


def test_bundles_are_unaffected_by_hot_key_slicing_and_partition_count(
    spark, awkward_dir
):
    tables = read_clinical(spark, awkward_dir)
    unsliced_rows = collect_tuples(build_patient_bundles(tables, 10))
    for num_partitions in ("3", "11"):
        with session_settings(
            spark,
            {HOT_ROWS_SETTING: "12", "spark.sql.shuffle.partitions": num_partitions},
        ):
            sliced_df = build_patient_bundles(tables, 10)
            assert "_slice" in get_physical_plan(sliced_df)
            assert_same_rows(sliced_df, unsliced_rows)


def test_synthetic_bundles_depend_on_seed_not_partition_count(spark):
    base_df, partitioned_df, reseeded_df = (
        generate_synthetic_bundles(spark, 30, *args)
        for args in ((1, 1), (1, 7), (2, 1))
    )
    assert_same_rows(base_df, partitioned_df)
    assert base_df.intersect(reseeded_df).isEmpty()


def test_synthetic_bundles_are_within_bounds_and_uniformly_distributed(
    spark, hospital_dir, tmp_path
):
    report = exports.synthesize_load_test(spark, hospital_dir, str(tmp_path)).toPandas()
    num_patients = run_sql(hospital_dir, "FROM patients").num_rows
    assert len(report) == report.patient_id.nunique() == num_patients
    assert report.birth_date.between("1940-01-01", "2005-12-31").all()
    assert report.first_date.between("2015-01-01", report.last_date).all()
    assert (report.last_date <= "2024-12-31").all()
    bounds = {"n_conditions": (0, 4), "n_encounters": (1, 8), "n_observations": (2, 12)}
    for column, (low, high) in bounds.items():
        standard_error = math.sqrt(((high - low + 1) ** 2 - 1) / 12 / num_patients)
        assert set(report[column]) == set(range(low, high + 1))
        assert abs(report[column].mean() - (low + high) / 2) < 4 * standard_error
    for gender in ("male", "female", "other"):
        assert abs((report.gender == gender).mean() - 1 / 3) < 4 * math.sqrt(
            2 / 9 / num_patients
        )

    type_order, resource_ids = [table.resource_type for table in CLINICAL_TABLES], []
    for bundle in read_exported_bundles(tmp_path):
        resources = [entry["resource"] for entry in bundle["entry"]]
        assert resources == sorted(
            resources, key=lambda resource: type_order.index(resource["resourceType"])
        )
        encounter_refs = {
            f"Encounter/{r['id']}"
            for r in resources
            if r["resourceType"] == "Encounter"
        }
        for observation in (r for r in resources if r["resourceType"] == "Observation"):
            assert observation["encounter"]["reference"] in encounter_refs
            assert (
                round(observation["valueQuantity"]["value"], 2)
                == observation["valueQuantity"]["value"]
            )
        resource_ids += [resource["id"] for resource in resources]
    assert len(set(resource_ids)) == len(resource_ids) and {
        uuid.UUID(value).version for value in resource_ids
    } == {4}


def test_synthetic_bundles_pass_quality_checks(spark, tmp_path):
    exports.synthesize_bundles(spark, output_dir=str(tmp_path / "raw"))
    tables = parse_bundle_files(
        spark, str(tmp_path / "raw"), str(tmp_path / "tables"), strict=True
    )
    rules = QualityRules(
        required_columns={table.name: table.columns for table in CLINICAL_TABLES},
        foreign_keys=(*PATIENT_FOREIGN_KEYS, ENCOUNTER_FOREIGN_KEY),
        exact_labels=True,
    )
    assert run_checks(tables, rules).agg(F.sum("n_bad")).first()[0] == 0
    diagnoses_df = (
        tables["conditions"].select("snomed_code", "condition_display").distinct()
    )
    assert_same_rows(diagnoses_df, list(DIAGNOSES))
    expected_labs = [(lab.code, lab.label, lab.unit) for lab in CORE_LABS.values()]
    assert_same_rows(
        tables["observations"].select("loinc_code", "lab_display", "unit").distinct(),
        expected_labs,
    )


def test_load_test_generates_no_bundles_for_empty_input(spark, empty_dir):
    assert exports.synthesize_load_test(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9])
def test_pseudonyms_match_standard_hmac_without_leaking_key_in_plan(spark, secret):
    ids_df = spark.range(2).selectExpr("if(id = 0, 'Zoë', NULL) AS patient_id")
    pseudonyms_df = ids_df.select(Pseudonyms(spark, secret).of("patient_id"))
    assert collect_tuples(pseudonyms_df) == [
        (compute_expected_pseudonym(secret, "patient_id:Zoë"),),
        (None,),
    ]
    assert "363636" not in get_physical_plan(pseudonyms_df)


def test_extract_uses_one_pseudonym_per_patient(spark, any_dir):
    expected = collect_tuples(run_sql(any_dir, load_sql("coarse_patients")))
    assert_same_rows(
        exports.deidentified_extract(spark, any_dir, SECRET),
        [
            (compute_expected_pseudonym(SECRET, f"patient_id:{row[0]}"), *row[1:])
            for row in expected
        ],
    )


def test_extract_removes_sensitive_values_and_remains_joinable(
    spark, hospital_dir, tmp_path
):
    exports.deidentified_extract(spark, hospital_dir, SECRET, str(tmp_path))
    source_tables = read_clinical(spark, hospital_dir)
    extract_tables = read_tables(spark, str(tmp_path))
    sensitive_suffixes = ("_id", "_display", "_date", "_start", "postal_code")
    sensitive_values = {
        value
        for df in source_tables.values()
        for row in collect_tuples(
            df.select(
                *[name for name in df.columns if name.endswith(sensitive_suffixes)]
            )
        )
        for value in row
    }
    # Skip gender: the previous test checks it exactly, and its value 'unknown' would match an invalid date.
    extract_rows = [
        row
        for df in extract_tables.values()
        for row in collect_tuples(df.drop("gender"))
    ]
    extract_values = {value for row in extract_rows for value in row if value}
    assert sorted(extract_values & sensitive_values) == []
    join_keys = ["pseudonym", "encounter_pseudonym"]
    extract_matched_df = extract_tables["observations"].join(
        extract_tables["encounters"], join_keys, "left_semi"
    )
    source_matched_df = source_tables["observations"].join(
        source_tables["encounters"], ["patient_id", "encounter_id"], "left_semi"
    )
    assert (
        extract_matched_df.count()
        == source_matched_df.join(
            source_tables["patients"], "patient_id", "left_semi"
        ).count()
        > 0
    )


def test_extract_rejects_empty_secret(spark, hospital_dir):
    with pytest.raises(ValueError):
        exports.deidentified_extract(spark, hospital_dir, "")
