"""Tests for bundle decoding and flattening. All resources and malformed lines are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.support import (
    assert_same_rows,
    make_bundle_json,
    create_bundle_lines_df,
    get_physical_plan,
    collect_tuples,
)
from wardlight.functions.dates import day_prefix
from wardlight.functions.text import reference_id
from wardlight.operators.ingest import queries
from wardlight.operators.ingest.flatten import (
    split_into_tables,
    flatten_records,
    flatten_table,
    flatten_with_rejects,
)
from wardlight.operators.ingest.history import demographic_history
from wardlight.operators.ingest.inspection import (
    bundle_contents,
    explode_resources,
    judge_lines,
    resource_field_census,
)
from wardlight.schemas import CONDITIONS, ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardlight.sources.tables import read_table

PATIENT_RESOURCE = {
    "resourceType": "Patient",
    "id": "anna",
    "gender": "female",
    "birthDate": "1971-11-30",
    "extension": [{"url": "https://example.org/race", "valueString": "native"}],
    "address": [{"postalCode": "00501"}, {"postalCode": "99950"}],
}
CONDITION_RESOURCE = {
    "resourceType": "Condition",
    "id": "gout",
    "subject": {"reference": "Patient/anna"},
    "code": {"coding": [{"code": "90560007", "display": "Gout"}, {"code": "M10"}]},
    "onsetDateTime": "2018-03-09T08:00:00Z",
    "clinicalStatus": {"coding": [{"code": "resolved"}]},
}
ENCOUNTER_RESOURCE = {
    "resourceType": "Encounter",
    "id": "visit",
    "subject": {"reference": "Patient/anna"},
    "class": {"code": "wellness"},
    "period": {"start": "2019-07-04T23:30:00-05:00"},
    "status": "finished",
}
OBSERVATION_RESOURCE = {
    "resourceType": "Observation",
    "id": "sugar",
    "subject": {"reference": "Patient/anna"},
    "encounter": {"reference": "Encounter/visit"},
    "code": {"coding": [{"code": "2345-7", "display": "Glucose"}]},
    "valueQuantity": {"value": 98.6, "unit": "mg/dL"},
    "effectiveDateTime": "2019-07-05",
    "status": "final",
}


def test_bundle_flattens_to_one_row_per_table(spark):
    tables = split_into_tables(
        flatten_records(
            create_bundle_lines_df(
                spark,
                make_bundle_json(
                    OBSERVATION_RESOURCE,
                    PATIENT_RESOURCE,
                    ENCOUNTER_RESOURCE,
                    CONDITION_RESOURCE,
                ),
            )
        )
    )
    assert {name: collect_tuples(df) for name, df in tables.items()} == {
        "patients": [("anna", "female", "1971-11-30", "native", "00501")],
        "conditions": [("gout", "anna", "90560007", "Gout", "2018-03-09", "resolved")],
        "encounters": [("visit", "anna", "wellness", "2019-07-04", "finished")],
        "observations": [
            (
                "sugar",
                "anna",
                "visit",
                "2345-7",
                "Glucose",
                98.6,
                "mg/dL",
                "2019-07-05",
                "final",
            )
        ],
    }


def test_flatten_combines_bundles_and_preserves_duplicates(spark):
    lines_df = create_bundle_lines_df(
        spark,
        make_bundle_json(PATIENT_RESOURCE, PATIENT_RESOURCE),
        make_bundle_json(PATIENT_RESOURCE | {"id": "ben"}),
        make_bundle_json(),
    )
    assert sorted(
        row[0] for row in collect_tuples(flatten_table(lines_df, PATIENTS))
    ) == ["anna", "anna", "ben"]


def test_empty_bundle_returns_empty_table_with_expected_schema(spark):
    patients_df = flatten_table(
        create_bundle_lines_df(spark, make_bundle_json()), PATIENTS
    )
    assert patients_df.isEmpty() and patients_df.schema == PATIENTS.schema


@pytest.mark.parametrize(
    ("expression", "text", "expected"),
    [
        (reference_id, "Patient/x-1", "x-1"),
        (reference_id, "x-1", "x-1"),
        (reference_id, None, None),
        (reference_id, "urn:uuid:x", "urn:uuid:x"),
        (reference_id, "Patient/a/_history/2", "2"),
        (reference_id, "Patient/", ""),
        (day_prefix, "2021-06-01T23:30:00-05:00", "2021-06-01"),
        (day_prefix, "2020", "2020"),
        (day_prefix, "", None),
        (day_prefix, None, None),
    ],
)
def test_extracts_reference_ids_and_date_prefixes(spark, expression, text, expected):
    assert (
        spark.range(1).select(expression(lit(text).cast("string"))).first()[0]
        == expected
    )


@pytest.mark.parametrize(
    ("extensions", "race"),
    [
        ([], None),
        (
            [{"valueString": "no url"}, {"url": "x/race", "valueString": "black"}],
            "black",
        ),
        ([{"url": "x/Race", "valueString": "black"}], None),
        ([{"url": "x/bracelet", "valueString": "red"}], "red"),
        (
            [
                {"url": "race", "extension": [{"valueString": "a"}]},
                {"url": "race", "valueString": "b"},
            ],
            None,
        ),
    ],
)
def test_race_uses_first_extension_with_matching_url(spark, extensions, race):
    lines_df = create_bundle_lines_df(
        spark, make_bundle_json(PATIENT_RESOURCE | {"extension": extensions})
    )
    assert flatten_table(lines_df, PATIENTS).first().race == race


def test_only_json_numbers_parse_as_lab_values(spark):
    raw_values = [7, 7.25, -1e-3, "7.25", True, None, [7], {"value": 7}]
    resources = [
        OBSERVATION_RESOURCE | {"valueQuantity": {"value": value, "unit": "u"}}
        for value in raw_values
    ]
    observations_df = flatten_table(
        create_bundle_lines_df(spark, make_bundle_json(*resources)), OBSERVATIONS
    ).select("value", "unit")
    assert (
        collect_tuples(observations_df)
        == [(7.0, "u"), (7.25, "u"), (-0.001, "u")] + [(None, "u")] * 5
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    location = {
        "resourceType": "Location",
        "id": "ward",
        "address": {"postalCode": "1"},
    }
    lines_df = create_bundle_lines_df(
        spark,
        make_bundle_json(
            location,
            PATIENT_RESOURCE | {"address": {"postalCode": "1"}},
            ENCOUNTER_RESOURCE | {"class": [{"code": "x"}]},
        ),
        make_bundle_json(
            CONDITION_RESOURCE
            | {"code": {"coding": []}, "subject": None, "clinicalStatus": "active"}
        ),
    )
    assert collect_tuples(flatten_table(lines_df, PATIENTS)) == [
        ("anna", "female", "1971-11-30", "native", None)
    ]
    assert collect_tuples(flatten_table(lines_df, ENCOUNTERS)) == [
        ("visit", "anna", None, "2019-07-04", "finished")
    ]
    assert collect_tuples(flatten_table(lines_df, CONDITIONS)) == [
        ("gout", None, None, None, "2018-03-09", None)
    ]


def test_duplicate_json_key_keeps_last_value(spark):
    payload = '{"entry": [{"resource": {"resourceType": "Patient", "id": "first", "id": "last"}}]}'
    assert (
        flatten_table(create_bundle_lines_df(spark, payload), PATIENTS)
        .first()
        .patient_id
        == "last"
    )


def test_lines_are_classified_by_first_failing_check(spark):
    valid_json = make_bundle_json(PATIENT_RESOURCE)
    expected = {
        None: ("blank", None, None),
        " \t": ("blank", None, None),
        valid_json[:-3]: ("malformed", None, None),
        valid_json + valid_json: ("malformed", None, None),
        f"{valid_json},{valid_json}": ("malformed", None, None),
        valid_json + "]": ("malformed", None, None),
        f"[{valid_json}]": ("malformed", None, None),
        valid_json.replace('"', "'"): ("malformed", None, None),
        "null": ("malformed", None, None),
        json.dumps(PATIENT_RESOURCE): ("not_bundle", None, None),
        make_bundle_json(): ("empty", 0, 0),
        make_bundle_json(PATIENT_RESOURCE, CONDITION_RESOURCE | {"id": None}): (
            "missing_id",
            2,
            2,
        ),
        make_bundle_json(PATIENT_RESOURCE, {"resourceType": "Location"}, None): (
            "ok",
            3,
            1,
        ),
        f"  {valid_json}\t": ("ok", 1, 1),
    }
    classified_df = judge_lines(create_bundle_lines_df(spark, *expected)).select(
        "payload", "verdict", "n_entries", "n_supported"
    )
    assert {row[0]: row[1:] for row in collect_tuples(classified_df)} == expected


def test_explode_resources_preserves_content(spark, any_dir):
    def to_canonical_json(resource):
        return None if resource is None else json.dumps(resource, sort_keys=True)

    expected = []
    for line in pq.read_table(f"{any_dir}/bundle_lines.parquet").to_pylist():
        try:
            entries = json.loads(line["payload"])["entry"]
        except (ValueError, TypeError, KeyError):
            continue
        for index, entry in enumerate(entries if isinstance(entries, list) else []):
            resource = entry.get("resource") if isinstance(entry, dict) else None
            fields = resource if isinstance(resource, dict) else {}
            resource_type = fields.get("resourceType")
            resource_id = fields.get("id")
            expected.append(
                (
                    line["line_id"],
                    index,
                    resource_type,
                    resource_id,
                    to_canonical_json(resource),
                )
            )
    exploded_rows = collect_tuples(queries.explode_resources(spark, any_dir))
    assert_same_rows(
        [
            (*row[:4], row[4] and to_canonical_json(json.loads(row[4])))
            for row in exploded_rows
        ],
        expected,
    )


def test_explode_resources_preserves_decimal_places(spark):
    payload = '{"entry": [{"resource": {"value": 7.0}}]}'
    assert (
        "7.0"
        in explode_resources(create_bundle_lines_df(spark, payload))
        .first()
        .resource_json
    )


def test_demographic_history_creates_new_version_on_each_change(spark):
    updated_patient = PATIENT_RESOURCE | {"address": []}
    history_df = demographic_history(
        create_bundle_lines_df(
            spark,
            make_bundle_json(PATIENT_RESOURCE),
            make_bundle_json(PATIENT_RESOURCE),
            make_bundle_json(updated_patient, PATIENT_RESOURCE),
        )
    )
    versions_df = history_df.selectExpr(
        "version", "postal_code", "minute(valid_from)", "minute(valid_to)"
    )
    assert_same_rows(
        versions_df, [(1, "00501", 0, 2), (2, None, 2, 2), (3, "00501", 2, None)]
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: flatten_table(df, OBSERVATIONS),
        flatten_with_rejects,
        lambda df: flatten_with_rejects(df, whole_files=True),
        explode_resources,
        judge_lines,
        bundle_contents,
    ],
)
def test_bundles_are_decoded_once_and_not_shuffled(spark, hospital_dir, operator):
    plan = get_physical_plan(operator(read_table(spark, hospital_dir, "bundle_lines")))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_field_census_distinguishes_explicit_null_from_missing_field(spark):
    lines_df = create_bundle_lines_df(
        spark,
        make_bundle_json({"id": None, "n": 1.5}, {"id": "a", "on": False}, "text"),
    )
    assert_same_rows(
        resource_field_census(lines_df).select(
            "resource_type", "field_name", "json_type", "n_resources"
        ),
        [
            (None, "id", "null", 1),
            (None, "id", "string", 1),
            (None, "n", "number", 1),
            (None, "on", "boolean", 1),
        ],
    )


@pytest.mark.parametrize(
    "size", [21_000_000, 135_000_000], ids=["long string", "over 128 MiB"]
)
def test_bundle_with_oversized_attachment_parses_without_data_loss(spark, size):
    attachment = {"resourceType": "Binary", "id": "scan", "data": "<data>"}
    small_df = create_bundle_lines_df(
        spark, make_bundle_json(attachment, PATIENT_RESOURCE)
    ).repartition(1)
    oversized_payload = expr(
        f"concat_ws(repeat('A', int(line_id) + {size}), split(payload, '<data>'))"
    )
    oversized_df = small_df.withColumn("payload", oversized_payload)
    assert collect_tuples(judge_lines(oversized_df).select("verdict", "n_entries")) == [
        ("ok", 2)
    ]
    assert_same_rows(flatten_with_rejects(oversized_df), flatten_with_rejects(small_df))
    exploded_df = explode_resources(oversized_df).selectExpr(
        "resource_id", f"octet_length(resource_json) > {size}"
    )
    assert_same_rows(exploded_df, [("scan", True), (PATIENT_RESOURCE["id"], False)])


@pytest.mark.parametrize(
    "operator",
    [flatten_with_rejects, judge_lines, explode_resources, resource_field_census],
)
def test_fallback_decoding_matches_default_decoding(
    spark, awkward_dir, monkeypatch, operator
):
    invalid_payloads = [
        "{'entry': []}",
        '{"entry": [NaN]}',
        '{"entry": [7, null, {"resource": "text"}]}',
        '{"entry": []},{}',
    ]
    lines_df = read_table(spark, awkward_dir, "bundle_lines").union(
        create_bundle_lines_df(spark, *invalid_payloads, first=1000)
    )
    expected = collect_tuples(operator(lines_df))
    monkeypatch.setattr(F, "try_parse_json", lambda _: lit(None).cast("variant"))
    assert_same_rows(operator(lines_df), expected)
