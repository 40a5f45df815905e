"""Sampling and sketch tests: deterministic properties are exact, and estimates stay within their error bounds."""

import bisect
from collections import Counter

from tests.support import assert_same_rows, run_sql, collect_tuples
from wardlight.operators.population import queries, sampling, sketches
from wardlight.plans.exports import approx_patient_counts
from wardlight.sources.tables import read_inputs
from wardlight.specification import load_sql


def test_sample_takes_up_to_25_encounters_per_stratum(spark, any_dir):
    strata_sql = """SELECT left(encounter_start, 4), encounter_class, list(DISTINCT encounter_id)
        FROM encounters WHERE encounter_id IS NOT NULL GROUP BY ALL"""
    strata = {
        row[:2]: set(row[2]) for row in collect_tuples(run_sql(any_dir, strata_sql))
    }
    sample = collect_tuples(queries.chart_review_sample(spark, any_dir))
    sample_sizes = Counter(row[:2] for row in set(sample))
    assert sample_sizes == {
        stratum: min(25, len(ids)) for stratum, ids in strata.items()
    }
    assert len(sample) == sample_sizes.total()
    for year, encounter_class, encounter_id, size, weight in sample:
        assert encounter_id in strata[year, encounter_class]
        assert (size, weight) == (
            len(strata[year, encounter_class]),
            size / sample_sizes[year, encounter_class],
        )


def test_duplicate_rows_do_not_bias_sampling(spark):
    # All 600 strata contain the same four IDs; the first ID has seven times as many rows as each of the others.
    encounters = spark.range(6000).selectExpr(
        "string(1000 + id div 10) AS encounter_start",
        "'wellness' AS encounter_class",
        "string(greatest(id % 10, 6)) AS encounter_id",
    )
    selection_counts = Counter(
        row.encounter_id
        for row in sampling.chart_review_sample(encounters, size=1).collect()
    )
    assert len(selection_counts) == 4 and all(
        110 <= count <= 190 for count in selection_counts.values()
    )


def test_samples_depend_on_seed_and_not_on_row_order(spark, hospital_dir):
    tables_by_sampler = {
        sampling.chart_review_sample: ["encounters"],
        sampling.matched_controls: ["patients", "conditions"],
    }
    for sampler, table_names in tables_by_sampler.items():
        inputs = read_inputs(spark, hospital_dir, *table_names)
        baseline = collect_tuples(sampler(*inputs))
        assert_same_rows(sampler(*[df.repartition(5) for df in inputs]), baseline)
        assert set(collect_tuples(sampler(*inputs, seed=1))) != set(baseline)


def test_controls_are_matched_within_stratum_without_replacement_until_exhausted(
    spark, any_dir
):
    patients = f"""SELECT patient_id, gender, year(born),
        coalesce(patient_id IN ({load_sql("diabetes_cohort")}), false)
        FROM ({load_sql("settled_patients")}) WHERE gender IS NOT NULL AND born IS NOT NULL"""
    patients = collect_tuples(run_sql(any_dir, patients))
    controls = {
        patient_id: (gender, year)
        for patient_id, gender, year, is_diabetic in patients
        if not is_diabetic
    }
    cases = {
        patient_id: (gender, year)
        for patient_id, gender, year, is_diabetic in patients
        if is_diabetic
    }
    control_counts = Counter(controls.values())
    pairs = queries.matched_controls(spark, any_dir)
    expected = [
        (patient_id, *stratum, control_counts[stratum])
        for patient_id, stratum in cases.items()
    ]
    assert_same_rows(pairs.drop("control_id"), expected)
    matched = pairs.filter("control_id IS NOT NULL").collect()
    assert len({row.control_id for row in matched}) == len(matched)
    assert all(controls[row.control_id] == cases[row.case_id] for row in matched)
    assert Counter(cases[row.case_id] for row in matched) == control_counts & Counter(
        cases.values()
    )


def test_patient_counts_from_sketches_are_within_five_percent(spark, any_dir):
    exact = """SELECT loinc_code, left(effective_date, 4) AS year, count(*), count(DISTINCT patient_id)
        FROM observations WHERE patient_id || loinc_code || effective_date IS NOT NULL
        GROUP BY CUBE (loinc_code, year) HAVING count(*) > 0"""
    exact = {row[:3]: row[3] for row in collect_tuples(run_sql(any_dir, exact))}
    estimates = collect_tuples(approx_patient_counts(spark, any_dir))
    assert_same_rows([row[:3] for row in estimates], list(exact))
    assert all(
        abs(row[3] - exact[row[:3]]) <= 0.05 * exact[row[:3]] for row in estimates
    )


def test_sketches_have_bounded_size_and_deduplicate_patients_across_groups(spark):
    observations = spark.range(600_000).selectExpr(
        "string(id div 2) AS patient_id",
        "string(id % 2) AS loinc_code",
        "'2020' AS effective_date",
    )
    sketches_df = sketches.patient_sketches(observations)
    assert all(len(row.patients) <= 17_000 for row in sketches_df.collect())
    for row in sketches.estimate_patient_counts(sketches_df).collect():
        assert abs(row.approx_patients - 300_000) <= 15_000


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    groups = f"""SELECT loinc_code, unit, is_diabetic, count(*), list(value ORDER BY value)
        FROM ({load_sql("flagged_observations")})
        WHERE loinc_code IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""
    groups = {row[:4]: row[4] for row in collect_tuples(run_sql(any_dir, groups))}
    estimates = collect_tuples(queries.approx_lab_quantiles(spark, any_dir))
    assert_same_rows([row[:4] for row in estimates], list(groups))
    for row in estimates:
        values, n = groups[row[:4]], row[3]
        assert list(row[4:]) == sorted(row[4:])
        for quantile, estimate in zip(sketches.QUANTILES.values(), row[4:]):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)
