"""Edge-case tests for the standard findings and views, with hand-computed expected results."""

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    create_clinical_dfs,
    create_df_from_tuples,
    collect_tuples,
)
from wardlight.functions.numbers import rounded_percent, rounded_ratio
from wardlight.operators.population import cohorts, findings


def create_conditions_df(spark, *rows):
    return create_df_from_tuples(
        spark, "conditions", "patient_id condition_display", rows
    )


def create_encounters_df(spark, encounter_counts):
    rows = [
        (patient_id,)
        for patient_id, count in encounter_counts.items()
        for _ in range(count)
    ]
    return create_df_from_tuples(spark, "encounters", "patient_id", rows)


def create_patients_df(spark, *patient_ids):
    return create_df_from_tuples(
        spark, "patients", "patient_id", [(patient_id,) for patient_id in patient_ids]
    )


@pytest.mark.parametrize(
    ("part", "whole", "ratio", "percent"),
    [
        (201, 200, 1.01, 100.5),
        (23, 80, 0.29, 28.8),
        (1, 3, 0.33, 33.3),
        (0, 5, 0, 0),
        (1, 0, None, None),
        (9 * 10**18, 9 * 10**18, 1, 100),
    ],
)
def test_ratios_use_exact_half_up_rounding(spark, part, whole, ratio, percent):
    part = lit(part).cast("long")
    whole = lit(whole).cast("long")
    row = (
        spark.range(1)
        .select(rounded_ratio(part, whole, 2), rounded_percent(part, whole, 1))
        .first()
    )
    assert tuple(row) == (ratio, percent)


def test_cohort_matches_labels_ignoring_ascii_case(spark):
    conditions_df = create_conditions_df(
        spark,
        ("a", "PreDIABETES"),
        ("a", "Diabetes"),
        (None, "diabetes"),
        ("b", "Diabetic foot"),
        ("c", "Diabeteſ"),
        ("d", None),
        ("e", "Asthma (mild)"),
    )
    assert_same_rows(cohorts.diabetes_cohort(conditions_df), [("a",), (None,)])
    assert_same_rows(cohorts.diabetes_cohort(conditions_df, term="a (M"), [("e",)])


def test_patient_summary_deduplicates_ids_and_counts_distinct_records(spark):
    tables = create_clinical_dfs(
        spark,
        patients=[
            {"patient_id": "a", "gender": "male", "race": "asian"},
            {"patient_id": "a", "gender": "female", "race": "white"},
            {"patient_id": "b"},
            {"patient_id": None},
        ],
        conditions=[
            {"patient_id": patient_id, "condition_id": "c"}
            for patient_id in ("a", "a", None, "ghost")
        ],
        observations=[
            {"patient_id": "a", "observation_id": observation_id}
            for observation_id in ("x", "y", None)
        ],
    )
    assert_same_rows(
        cohorts.patient_summary(tables).drop("birth_date", "postal_code"),
        [
            ("a", "female", "white", 1, 0, 2),
            ("b", None, None, 0, 0, 0),
            (None, None, None, 0, 0, 0),
        ],
    )


def test_a1c_trend_sorts_nulls_first(spark):
    rows = [
        ("b", "2020", 5.0),
        ("a", "2021", float("nan")),
        ("a", None, 6.0),
        (None, "2019", 7.0),
    ]
    observations_df = create_df_from_tuples(
        spark, "observations", "patient_id effective_date value", rows
    )
    trend_df = cohorts.a1c_trend(
        observations_df.withColumn("loinc_code", lit("4548-4")),
        create_conditions_df(
            spark, ("a", "diabetes"), ("a", "Diabetes"), (None, "diabetes")
        ),
    )
    assert collect_tuples(trend_df) == [
        (None, "2019", 7.0, 0),
        ("a", None, 6.0, 1),
        ("a", "2021", None, 1),
        ("b", "2020", 5.0, 0),
    ]


def test_prevalence_counts_orphans_in_numerator_and_duplicate_patients_in_denominator(
    spark,
):
    rows = [
        ("a", "Gout"),
        ("a", "Gout"),
        ("ghost", "Gout"),
        (None, "Acne"),
        ("a", None),
    ]
    conditions_df = create_conditions_df(spark, *rows)
    assert collect_tuples(
        findings.condition_prevalence(
            conditions_df, create_patients_df(spark, "a", "a", None)
        )
    ) == [
        ("Gout", 2, 66.7),
        ("Acne", 0, 0.0),
    ]
    assert collect_tuples(
        findings.condition_prevalence(conditions_df, create_patients_df(spark), limit=1)
    ) == [("Gout", 2, None)]


def test_encounter_rate_weights_patients_by_condition_row_count(spark):
    conditions_df = create_conditions_df(
        spark,
        *[(patient_id, "Asthma") for patient_id in ("a", "a", "b", "unseen")],
        ("b", None),
    )
    rates_df = findings.encounter_rate_by_condition(
        conditions_df, create_encounters_df(spark, {"a": 1, "b": 4})
    )
    assert collect_tuples(rates_df) == [(None, 4.0), ("Asthma", 2.0)]


def test_high_utilizers_use_interpolated_percentile_threshold(spark):
    encounter_counts = {f"p{n}": n for n in range(1, 11)}
    patients_df = create_patients_df(spark, *encounter_counts, "p10")
    high_utilizers_df = findings.high_utilizers(
        create_encounters_df(spark, encounter_counts), patients_df
    )
    assert collect_tuples(high_utilizers_df) == [("p10", 10, None, None)] * 2
    encounters_with_orphans_df = create_encounters_df(
        spark, {**encounter_counts, "ghost": 20, None: 20}
    )
    assert findings.high_utilizers(encounters_with_orphans_df, patients_df).isEmpty()


def test_null_encounter_class_is_included_in_volume_but_not_in_pivot(spark):
    rows = [
        ("2020-01", "emergency"),
        ("2020", None),
        ("2020", None),
        ("2019", "AMB"),
        (None, "wellness"),
    ]
    encounters_df = create_df_from_tuples(
        spark, "encounters", "encounter_start encounter_class", rows
    )
    assert collect_tuples(findings.encounter_volume_by_year(encounters_df)) == [
        ("2019", "AMB", 1),
        ("2020", None, 2),
        ("2020", "emergency", 1),
    ]
    assert collect_tuples(findings.encounter_volume_pivot(encounters_df)) == [
        ("2019", 0, 0, 0, 0, 1),
        ("2020", 0, 1, 0, 0, 0),
    ]
    dynamic_pivot_df = findings.encounter_volume_pivot(encounters_df, classes=None)
    assert dynamic_pivot_df.columns == ["year", "AMB", "emergency"]
    assert collect_tuples(dynamic_pivot_df) == [("2019", 1, 0), ("2020", 0, 1)]
    assert collect_tuples(findings.emergency_rate_by_year(encounters_df)) == [
        ("2019", 0, 1, 0.0),
        ("2020", 1, 3, 33.3),
    ]


def test_cohort_stats_return_one_row_without_valid_values(spark):
    rows = [("a", "4548-4", float("nan"))]
    observations_df = create_df_from_tuples(
        spark, "observations", "patient_id loinc_code value", rows
    )
    assert collect_tuples(
        findings.cohort_a1c_stats(observations_df, create_patients_df(spark, "a"))
    ) == [(None, None, None, 1)]
    assert collect_tuples(
        findings.cohort_a1c_stats(observations_df, create_patients_df(spark))
    ) == [(None, None, None, 0)]


def test_labs_per_encounter_class_includes_encounters_without_labs(spark):
    encounter_rows = [
        ("e1", "inpatient"),
        ("e2", "inpatient"),
        ("e1", None),
        (None, "wellness"),
    ]
    observation_rows = [
        ("e1", "x"),
        ("e1", "x"),
        ("e1", "y"),
        ("e1", "z"),
        ("e1", None),
        ("lost", "w"),
    ]
    rates_df = findings.labs_per_encounter_class(
        create_df_from_tuples(
            spark, "encounters", "encounter_id encounter_class", encounter_rows
        ),
        create_df_from_tuples(
            spark, "observations", "encounter_id observation_id", observation_rows
        ),
    )
    assert collect_tuples(rates_df) == [
        (None, 1, 3, 3.0),
        ("inpatient", 2, 3, 1.5),
        ("wellness", 0, 0, None),
    ]
