"""Boundary tests for time-based rules, plus other cases with hand-computed expected results."""

from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    make_bundle_json,
    create_clinical_dfs,
    create_df_from_tuples,
    create_bundle_lines_df,
    collect_tuples,
)
from wardlight.operators.longitudinal import diabetes, kidney, visits
from wardlight.operators.population import comorbidity, identity
from wardlight.operators.quality import profiling, repairs
from wardlight.vocabulary import A1C, CREATININE


def day(offset):
    return str(date(2020, 1, 1) + timedelta(offset))


def create_encounters_df(spark, *rows):
    encounter_rows = [
        (patient_id, day(offset), encounter_class, f"e{i}")
        for i, (patient_id, offset, encounter_class) in enumerate(rows)
    ]
    return create_df_from_tuples(
        spark,
        "encounters",
        "patient_id encounter_start encounter_class encounter_id",
        encounter_rows,
    )


def create_observations_df(spark, lab, *rows):
    observation_rows = [
        (patient_id, day(offset), value, lab.code, lab.label, lab.unit)
        for patient_id, offset, value in rows
    ]
    columns = "patient_id effective_date value loinc_code lab_display unit"
    return create_df_from_tuples(spark, "observations", columns, observation_rows)


def catalog(spark):
    unit_specs = [("mg/dL", 0.4, 5.0, 1.0), ("µmol/L", 35.0, 442.0, 0.01)]
    rows = [
        (CREATININE.code, CREATININE.label, CREATININE.unit, *spec)
        for spec in unit_specs
    ]
    return create_df_from_tuples(
        spark,
        "lab_catalog",
        "loinc_code lab_name standard_unit unit low_limit high_limit factor",
        rows,
    )


def create_diabetes_conditions_df(spark, *patient_ids):
    rows = [(patient_id, "Diabetes", day(0)) for patient_id in patient_ids]
    return create_df_from_tuples(
        spark, "conditions", "patient_id condition_display onset_date", rows
    )


def test_acute_returns_and_care_episodes_use_inclusive_30_day_gap(spark):
    rows = [
        ("a", 0, "emergency"),
        ("a", 30, "emergency"),
        ("a", 30, "inpatient"),
        ("a", 61, "emergency"),
    ]
    encounters_df = create_encounters_df(spark, *rows)
    returns_df = visits.acute_return_rate(encounters_df).drop("return_pct")
    assert_same_rows(returns_df, [(2020, "emergency", 3, 1), (2020, "inpatient", 1, 0)])
    expected_episodes = [
        ("a", 1, day(0), day(30), 3, True),
        ("a", 2, day(61), day(61), 1, False),
    ]
    assert_same_rows(visits.care_episodes(encounters_df), expected_episodes)


def test_frequent_emergency_users_rolling_window_is_365_days(spark):
    day_offsets = {"a": (0, 1, 2, 364), "b": (0, 1, 2, 2, 365)}
    encounters_df = create_encounters_df(
        spark,
        *[
            (patient_id, offset, "emergency")
            for patient_id in day_offsets
            for offset in day_offsets[patient_id]
        ],
    )
    assert collect_tuples(visits.frequent_emergency_users(encounters_df)) == [
        ("a", day(364), 4, day(364))
    ]


def test_survival_curve_drops_at_each_admission_among_at_risk_patients(spark):
    index_encounters = [(patient_id, 0, "wellness") for patient_id in "abcd"]
    encounters_df = create_encounters_df(
        spark,
        *index_encounters,
        ("a", 0, "inpatient"),
        ("b", 9, "inpatient"),
        ("b", 20, "inpatient"),
    )
    survival_df = visits.time_to_first_admission(
        encounters_df, create_diabetes_conditions_df(spark)
    )
    assert_same_rows(survival_df, [(0, 0, 4, 1, 0.75), (0, 9, 3, 1, 0.5)])


def test_a1c_as_of_join_uses_daily_max_and_ignores_later_results(spark):
    encounters_df = create_encounters_df(
        spark, *[("a", offset, "wellness") for offset in (4, 5, 8)]
    )
    observations_df = create_observations_df(
        spark, A1C, ("a", 5, 6.0), ("a", 5, 7.0), ("a", 7, 99.0), ("a", 9, 8.0)
    )
    latest_a1c_df = diabetes.last_a1c_at_encounter(
        encounters_df, observations_df
    ).select("encounter_id", "a1c_value", "days_since")
    assert_same_rows(
        latest_a1c_df, [("e0", None, None), ("e1", 7.0, 0), ("e2", 7.0, 3)]
    )


def test_controlled_a1c_has_longer_retest_interval(spark):
    patient_ids = ("controlled", "raised", "untested")
    observations_df = create_observations_df(
        spark, A1C, ("controlled", 10, 6.9), ("raised", 10, 7.0), ("raised", 200, 6.0)
    )
    patients_df = create_df_from_tuples(
        spark, "patients", "patient_id", [(patient_id,) for patient_id in patient_ids]
    )
    as_of = date.fromisoformat(day(110))
    overdue_df = diabetes.overdue_a1c_tests(
        create_diabetes_conditions_df(spark, *patient_ids, "ghost"),
        observations_df,
        patients_df,
        as_of,
    )
    assert_same_rows(
        overdue_df.select("patient_id", "days_overdue"),
        [("raised", 8), ("untested", 18)],
    )


def test_creatinine_rise_of_exactly_50_percent_within_7_days_triggers_alert(spark):
    rows = [
        ("a", 0, 0.8),
        ("a", 7, 1.2),
        ("b", 0, 0.8),
        ("b", 8, 2.0),
        ("c", 0, 0.8),
        ("c", 0, 2.0),
    ]
    alerts_df = kidney.creatinine_rise_alerts(
        create_observations_df(spark, CREATININE, *rows)
    )
    assert collect_tuples(alerts_df) == [("a", day(7), 1.2, 0.8)]


def test_low_egfr_is_chronic_only_without_intervening_normal_result(spark):
    patient_rows = [
        ("a", "male", "1960-05-05"),
        ("b", "Female", "1960-05-05"),
        ("c", "other", "1960-05-05"),
    ]
    patients_df = create_df_from_tuples(
        spark, "patients", "patient_id gender birth_date", patient_rows
    )
    rows = [
        ("a", 0, 2.0),
        ("a", 90, 2.0),
        ("b", 0, 2.0),
        ("b", 50, 0.7),
        ("b", 120, 2.0),
        ("c", 0, 2.0),
    ]
    stages_df = kidney.kidney_function_stages(
        create_observations_df(spark, CREATININE, *rows), patients_df, catalog(spark)
    )
    assert sorted(collect_tuples(stages_df)) == [
        ("a", day(90), pytest.approx(37.5, abs=0.05), "G3b", day(0), True),
        ("b", day(120), pytest.approx(28.1, abs=0.05), "G4", day(120), False),
    ]


def test_comorbidity_pair_counts_are_exact_for_patients_with_many_codes(spark):
    codes = [f"c{i:03d}" for i in range(150)]
    codes_by_patient = {
        "widest": codes,
        "wide": codes[:140],
        "long": codes[5:140],
        "short": codes[:3],
    }
    rows = [
        (patient_id, code)
        for patient_id, patient_codes in codes_by_patient.items()
        for code in patient_codes
    ]
    pair_counts = {
        pair: sum(
            set(pair) <= set(patient_codes)
            for patient_codes in codes_by_patient.values()
        )
        for pair in combinations(codes, 2)
    }
    pairs_df = comorbidity.comorbidity_pairs(
        create_df_from_tuples(spark, "conditions", "patient_id snomed_code", rows)
    )
    expected = [(*pair, n) for pair, n in pair_counts.items() if n >= 3]
    assert_same_rows(pairs_df.select("code_a", "code_b", "n_both"), expected)


def test_drift_is_zero_for_equal_and_one_for_disjoint_distributions(spark):
    baseline_df = create_df_from_tuples(
        spark,
        "observations",
        "loinc_code unit value",
        [("K", "u", 1.0), ("K", "u", 3.0)] * 2,
    )
    site_values = [("same", 1.0), ("same", 3.0), ("between", 2.0), ("above", 9.0)]
    messages = [
        (message_id, site, "K", "u", value)
        for message_id, (site, value) in enumerate(site_values)
    ]
    feed_df = create_df_from_tuples(
        spark, "lab_feed", "message_id source_site loinc_code unit value", messages * 2
    )
    drift_df = profiling.lab_distribution_drift(feed_df, baseline_df).select(
        "source_site", "n_feed", "distance"
    )
    assert_same_rows(
        drift_df, [("same", 2, 0.0), ("between", 1, 0.5), ("above", 1, 1.0)]
    )


def test_orphan_repair_matches_patient_by_normalized_id_or_encounter(spark):
    encounter_rows = [
        ("sure", "a"),
        ("sure", "ghost"),
        ("shared", "a"),
        ("shared", "b"),
    ]
    observation_rows = [
        ("a", "sure"),
        (" URN:UUID:B", "sure"),
        (None, "sure"),
        ("ghost", "shared"),
    ]
    tables = create_clinical_dfs(
        spark, patients=[{"patient_id": "a"}, {"patient_id": "b"}]
    )
    tables["encounters"] = create_df_from_tuples(
        spark, "encounters", "encounter_id patient_id", encounter_rows
    )
    tables["observations"] = create_df_from_tuples(
        spark, "observations", "patient_id encounter_id", observation_rows
    )
    assert_same_rows(
        repairs.orphan_repair_proposals(tables).drop("record_id"),
        [
            ("encounters", "ghost", None, "none"),
            ("observations", " URN:UUID:B", "b", "id_spelling"),
            ("observations", None, "a", "encounter"),
            ("observations", "ghost", None, "none"),
        ],
    )


def test_overdue_a1c_includes_patients_without_onset_date_and_ignores_withdrawn_results(
    spark,
):
    patient_ids = ["tested long ago", "tested lately", "withdrawn", "no date at all"]
    patients_df = create_df_from_tuples(
        spark, "patients", "patient_id", [(patient_id,) for patient_id in patient_ids]
    )
    conditions_df = create_df_from_tuples(
        spark,
        "conditions",
        "patient_id condition_display",
        [(patient_id, "Diabetes") for patient_id in patient_ids],
    )
    rows = [
        (patient_ids[0], day(0), None),
        (patient_ids[1], day(190), None),
        (patient_ids[2], day(7), "final"),
    ]
    rows = [
        (*row, A1C.code, 6.0)
        for row in [*rows, (patient_ids[2], day(190), "entered-in-error")]
    ]
    observations_df = create_df_from_tuples(
        spark, "observations", "patient_id effective_date status loinc_code value", rows
    )
    overdue_df = diabetes.overdue_a1c_tests(
        conditions_df, observations_df, patients_df, date.fromisoformat(day(200))
    )
    assert_same_rows(
        overdue_df.select("patient_id", "days_overdue"),
        [(patient_ids[0], 17), (patient_ids[2], 10), (patient_ids[3], None)],
    )


def test_kidney_stages_convert_units_and_skip_future_and_withdrawn_results(spark):
    patient_rows = [(patient_id, "male", "1960-05-05") for patient_id in "abc"]
    patients_df = create_df_from_tuples(
        spark, "patients", "patient_id gender birth_date", patient_rows
    )
    rows = [
        ("a", day(0), CREATININE.code, None, 200.0, "µmol/L", None),
        ("a", day(5), CREATININE.code, "Creatinine", 0.7, "mg/dL", "entered-in-error"),
        ("a", "2099-12-31", CREATININE.code, "Creatinine", 0.7, "mg/dL", "final"),
        ("b", day(1), "LOCAL-1", "CREATININE ", 2.0, "mg/dl", "final"),
        ("c", day(0), "ratio", "BUN/creatinine ratio", 2.0, "mg/dL", "final"),
        ("c", day(0), CREATININE.code, "Creatinine", 2.0, "µmol/L", "final"),
    ]
    columns = "patient_id effective_date loinc_code lab_display value unit status"
    stages_df = kidney.kidney_function_stages(
        create_df_from_tuples(spark, "observations", columns, rows),
        patients_df,
        catalog(spark),
    )
    expected_egfr = pytest.approx(37.5, abs=0.05)
    assert sorted(row[:3] for row in collect_tuples(stages_df)) == [
        ("a", day(0), expected_egfr),
        ("b", day(1), expected_egfr),
    ]


def test_quality_gate_loads_mostly_valid_batch_and_holds_malformed_batch(spark):
    valid_json = make_bundle_json(
        {
            "resourceType": "Patient",
            "id": "a",
            "gender": "male",
            "birthDate": "1960-05-05",
        }
    )

    def run_quality_gate(*payloads):
        rows = repairs.delivery_quality_gate(
            create_clinical_dfs(spark), create_bundle_lines_df(spark, *payloads)
        ).collect()
        return {row.decision for row in rows}, {
            row.subject: row.status for row in rows if row.worse
        }

    # Payloads are deliberately truncated to produce malformed lines.
    assert run_quality_gate(*[valid_json] * 30, valid_json[:20], "") == (
        {"load"},
        {"malformed_lines": "WARN"},
    )
    assert run_quality_gate(valid_json[:20], valid_json[:30]) == (
        {"hold"},
        {"malformed_lines": "FAIL", "usable_resources": "FAIL"},
    )


def test_person_summary_counts_distinct_records_across_linked_ids(spark):
    encounter_rows = [
        {"encounter_id": encounter_id, "patient_id": patient_id}
        for encounter_id, patient_id in ["1a", "1b", "2b", "3x", "4c", "5z"]
    ]
    tables = create_clinical_dfs(
        spark,
        patients=[{"patient_id": patient_id} for patient_id in "aabc"],
        encounters=encounter_rows,
    )
    links_df = create_df_from_tuples(
        spark, "patient_links", "patient_id other_patient_id", ["bx", "xa", "yz"]
    )
    assert_same_rows(
        identity.person_summary(tables, links_df),
        [("a", 2, 0, 3, 0), ("c", 1, 0, 1, 0)],
    )
