"""Model tests: deterministic columns are compared with SQL, and predictions are evaluated on held-out data."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import assert_same_rows, create_df, create_df_from_tuples, run_sql
from wardlight.models import anomalies, forecast, imputation, matching, queries, risk
from wardlight.schemas import CHILD_TABLES
from wardlight.sources.tables import read_clinical, read_inputs
from wardlight.specification import load_sql
from wardlight.vocabulary import CORE_LABS

PROFILE_LABS = ["glucose", "creatinine", "hemoglobin"]


@pytest.fixture(params=["hospital_dir", "large_hospital_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def query_patient_facts(data_dir, columns, where):
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({load_sql('patient_facts')}) WHERE {where}"
    )


def compute_auc(labels, scores):
    ranks, n_positive = scores.rank(), labels.sum()
    u_statistic = ranks[labels == 1].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * (len(labels) - n_positive))


def test_every_patient_gets_a_diabetes_score(spark, any_dir):
    scores = queries.diabetes_risk_model(spark, any_dir)
    expected = query_patient_facts(any_dir, "patient_id, is_diabetic", "known")
    assert_same_rows(scores.where("score BETWEEN 0 AND 1").drop("score"), expected)


def test_every_patient_gets_an_acute_use_score(spark, any_dir):
    scores = queries.acute_use_risk_model(spark, any_dir).where("score BETWEEN 0 AND 1")
    assert_same_rows(
        scores.drop("score"),
        query_patient_facts(
            any_dir, "patient_id, had_acute, prior_encounters", "known"
        ),
    )


def test_acute_use_scores_meet_auc_and_calibration_bounds_in_holdout_year(
    spark, realistic_dir
):
    scores = queries.acute_use_risk_model(spark, realistic_dir).toPandas()
    assert (
        compute_auc(scores.had_acute, scores.score)
        >= compute_auc(scores.had_acute, scores.prior_encounters) - 0.05
    )
    assert 0.5 <= scores.score.mean() / scores.had_acute.mean() <= 2


def test_acute_use_scores_have_no_leakage_from_target_year(spark, hospital_dir):
    tables = read_clinical(spark, hospital_dir)
    history = {
        t.name: tables[t.name].where(col(t.date_column) < "2024") for t in CHILD_TABLES
    }
    scores = [
        risk.predict_acute_use_risk(inputs).scores.drop("had_acute")
        for inputs in (tables, tables | history)
    ]
    assert_same_rows(*scores)


def test_every_patient_with_glucose_gets_an_a1c_estimate(spark, any_dir):
    estimates = queries.impute_a1c(spark, any_dir).where(
        "estimated_a1c BETWEEN 4 AND 14"
    )
    expected = query_patient_facts(
        any_dir, "patient_id, glucose, a1c", "glucose IS NOT NULL"
    )
    assert_same_rows(estimates.drop("estimated_a1c"), expected)


def test_a1c_estimates_explain_most_of_the_variance(spark, realistic_dir):
    labelled_pdf = queries.impute_a1c(spark, realistic_dir).toPandas().dropna()
    rmse = np.sqrt(
        ((labelled_pdf.estimated_a1c - labelled_pdf.observed_a1c) ** 2).mean()
    )
    assert rmse <= 0.6 * labelled_pdf.observed_a1c.std(ddof=0)


def test_observed_a1c_does_not_leak_into_same_patient_estimate(spark, hospital_dir):
    observations, patients = read_inputs(
        spark, hospital_dir, "observations", "patients"
    )
    before = (
        imputation.impute_a1c(observations, patients).where("observed_a1c < 7").first()
    )
    is_target = col("patient_id") == before.patient_id
    elevated_value = when(is_target & (col("loinc_code") == "4548-4"), 14.0).otherwise(
        col("value")
    )
    after = (
        imputation.impute_a1c(
            observations.withColumn("value", elevated_value), patients
        )
        .where(is_target)
        .first()
    )
    assert after.observed_a1c == 14
    assert after.estimated_a1c == pytest.approx(before.estimated_a1c, rel=1e-9)


def test_similar_patients_are_exact_nearest_neighbours(spark, any_dir):
    profiles = query_patient_facts(
        any_dir, f"patient_id, {', '.join(PROFILE_LABS)}", "has_profile"
    ).to_pandas()
    scaled = (profiles[PROFILE_LABS] / profiles[PROFILE_LABS].std(ddof=0)).to_numpy()
    distance_matrix = np.linalg.norm(scaled[:, None] - scaled[None], axis=2)
    np.fill_diagonal(distance_matrix, np.inf)
    index_by_id = {
        patient_id: index for index, patient_id in enumerate(profiles.patient_id)
    }
    neighbours = queries.similar_patients(spark, any_dir).collect()
    assert (
        len({(row.patient_id, row.neighbour_id) for row in neighbours})
        == len(neighbours)
        == 5 * len(index_by_id)
    )
    for row in neighbours:
        distances = distance_matrix[index_by_id[row.patient_id]]
        assert row.distance == pytest.approx(
            distances[index_by_id[row.neighbour_id]], abs=1e-9
        )
        assert row.distance == pytest.approx(
            np.sort(distances)[row.neighbour_rank - 1], abs=1e-9
        )


def test_every_patient_with_a_profile_gets_a_segment(spark, any_dir):
    segments = queries.patient_segments(spark, any_dir).where("segment BETWEEN 0 AND 4")
    expected = query_patient_facts(
        any_dir, f"patient_id, {', '.join(PROFILE_LABS)}", "has_profile"
    )
    assert_same_rows(segments.drop("segment"), expected)


def test_segments_are_compact(spark, realistic_dir):
    segments = queries.patient_segments(spark, realistic_dir).toPandas()
    scaled = segments[PROFILE_LABS] / segments[PROFILE_LABS].std(ddof=0)
    centroids = scaled.groupby(segments.segment).mean().to_numpy()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids[None]) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 5
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(segments)), segments.segment].sum()
    assert inertia <= 0.5 * ((scaled - scaled.mean()) ** 2).sum().sum()


def test_forecast_includes_actual_counts(spark, any_dir):
    result = queries.encounter_volume_forecast(spark, any_dir).where(
        "forecast BETWEEN 0 AND 1e9"
    )
    assert_same_rows(
        result.drop("forecast"), run_sql(any_dir, load_sql("monthly_volume"))
    )


@pytest.mark.parametrize(
    ("folder", "bound"), [("hospital_dir", 1.25), ("large_hospital_dir", 0.95)]
)
def test_forecast_error_is_bounded_relative_to_prior_year_baseline(
    spark, request, folder, bound
):
    pdf = queries.encounter_volume_forecast(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert (pdf.forecast - pdf.actual).abs().sum() <= bound * (
        pdf.year_before - pdf.actual
    ).abs().sum()


def test_forecast_has_no_leakage_from_target_year(spark, hospital_dir):
    (encounters,) = read_inputs(spark, hospital_dir, "encounters")
    inputs = (encounters, encounters.where("encounter_start < '2024'"))
    assert_same_rows(
        *[forecast.encounter_volume_forecast(df).drop("actual") for df in inputs]
    )


def test_match_groups_are_unique_complete_and_not_already_linked(spark, any_dir):
    clusters = run_sql(any_dir, load_sql("patient_identity_clusters")).to_pydict()
    master_by_patient = dict(zip(clusters["patient_id"], clusters["master_id"]))
    matches = queries.duplicate_patient_matching(spark, any_dir).toPandas()
    groups = {
        frozenset(group.patient_id): group for _, group in matches.groupby("group_id")
    }
    assert (
        len(groups) == matches.group_id.nunique()
        and matches.match_probability.between(0, 1).all()
    )
    assert matches.is_best.sum() == matches.patient_id.nunique()
    for members, group in groups.items():
        assert {len(members)} == {len(group)} == set(group.group_size)
        assert len({master_by_patient[member] for member in members}) > 1


def query_linked_pairs(data_dir, where):
    """Return ID pairs of linked records, aliased `a` and `b`, that share a valid birth date and satisfy `where`."""
    sql = f"""WITH single AS (FROM patients QUALIFY count(*) OVER (PARTITION BY patient_id) = 1)
        SELECT a.patient_id, b.patient_id AS other FROM ({load_sql("patient_identity_clusters")}) AS couple
        JOIN single AS a ON a.patient_id = master_id JOIN single AS b ON b.patient_id = couple.patient_id
        WHERE cluster_size = 2 AND a.patient_id != b.patient_id AND a.birth_date BETWEEN '1910' AND '2020'
            AND try_cast(a.birth_date AS DATE)::VARCHAR = b.birth_date AND {where}"""
    return set(zip(*run_sql(data_dir, sql).to_pydict().values()))


def match_with_held_out_links(patients, links, held_out_pairs):
    """Run matching without the held-out links; return the matches and the group IDs each held-out pair shares."""
    held_out_ids = [patient_id for pair in held_out_pairs for patient_id in pair]
    matches_df = matching.duplicate_patient_matching(
        patients, links.where(~col("patient_id").isin(held_out_ids))
    )
    matches = matches_df.where("patient_id NOT LIKE 'padding%'").toPandas()
    groups = matches.groupby("patient_id").group_id.agg(set)
    return matches, {
        pair: groups.get(pair[0], set()) & groups.get(pair[1], set())
        for pair in held_out_pairs
    }


def test_matching_recovers_held_out_links(spark, large_hospital_dir):
    clusters = run_sql(
        large_hospital_dir, load_sql("patient_identity_clusters")
    ).to_pandas()
    sampled_pairs = clusters.query(
        "cluster_size == 2 and patient_id != master_id"
    ).sort_values("patient_id")[::3]
    held_out = set(zip(sampled_pairs.master_id, sampled_pairs.patient_id))
    matches, _ = match_with_held_out_links(
        *read_inputs(spark, large_hospital_dir, "patients", "patient_links"), held_out
    )
    candidate_pairs = matches.merge(matches, on=["group_id", "match_probability"])
    unlinked = candidate_pairs.query(
        "patient_id_x < patient_id_y and master_id_x != master_id_y"
    )
    pair_scores = unlinked.groupby(
        ["patient_id_x", "patient_id_y"]
    ).match_probability.max()
    is_held_out = pair_scores.index.isin(held_out).astype(int)
    assert is_held_out.sum() >= 0.85 * len(held_out)
    assert compute_auc(is_held_out, pair_scores) >= 0.85


def test_matching_recovers_all_address_changes_and_typos_among_distractors(
    spark, large_hospital_dir
):
    area_differs = "left(a.postal_code, 3) != left(b.postal_code, 3)"
    moved = query_linked_pairs(
        large_hospital_dir,
        f"a.gender = b.gender AND a.gender LIKE '%male' AND {area_differs}",
    )
    mistyped = query_linked_pairs(
        large_hospital_dir, "a.postal_code = b.postal_code AND a.postal_code LIKE '%7'"
    )
    patients, links = read_inputs(
        spark, large_hospital_dir, "patients", "patient_links"
    )
    # Inject day-of-birth typos and ten distractors per patient whose demographics differ only in postal code.
    mistyped_date = expr(
        "concat(left(birth_date, 8), if(birth_date LIKE '%11', '12', '11'))"
    )
    is_mistyped = col("patient_id").isin([other_id for _, other_id in mistyped])
    patients = patients.withColumn(
        "birth_date", when(is_mistyped, mistyped_date).otherwise(col("birth_date"))
    )
    distractors = patients.selectExpr("*", "explode(sequence(1, 10)) AS n").selectExpr(
        "concat('padding', patient_id, n) AS patient_id",
        *patients.columns[1:-1],
        "string(10000 + pmod(hash(patient_id, n), 90000)) AS postal_code",
    )
    _, shared_groups = match_with_held_out_links(
        patients.union(distractors), links, moved | mistyped
    )
    for pairs in (moved, mistyped):
        assert len(pairs) >= 10 and all(shared_groups[pair] for pair in pairs)


def test_anomaly_history_excludes_duplicates_of_the_scored_observation(spark):
    rng = random.Random(5)
    columns = "observation_id patient_id loinc_code value"
    normal_rows = [
        (f"{p}-{i}", f"p{p}", "K", 4 + p % 5 + rng.gauss(0, 0.2))
        for p in range(60)
        for i in range(3)
    ]
    outlier_rows = [*[("error", "p0", "K", 8.0)] * 3, *[(None, "p5", "K", 8.0)] * 2]
    observations = create_df_from_tuples(
        spark, "observations", columns, normal_rows + outlier_rows
    )
    scores = anomalies.lab_anomaly_scores(
        observations, create_df(spark, "patients", [])
    )
    assert_same_rows(
        scores.where("value = 8").select("n_history", "is_anomaly"), [(3, True)] * 5
    )


def test_scoring_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.score_new_patients(spark, empty_dir).isEmpty()


def test_every_coded_value_gets_an_anomaly_score(spark, any_dir):
    scores = queries.lab_anomaly_scores(spark, any_dir).where("score BETWEEN 0 AND 1e9")
    columns = ["observation_id", "patient_id", "loinc_code", "unit", "value"]
    expected_sql = f"SELECT {', '.join(columns)} FROM observations WHERE loinc_code IS NOT NULL AND isfinite(value)"
    assert_same_rows(scores.select(*columns), run_sql(any_dir, expected_sql))


def test_anomaly_scores_detect_swapped_samples_within_valid_range(
    spark, large_hospital_dir
):
    # Simulate sample swaps: overwrite some results with another patient's value for the same lab test.
    rows = pq.read_table(f"{large_hospital_dir}/observations.parquet").to_pylist()
    rng = random.Random(4)
    a1c_rows = [
        row
        for row in rows
        if row["loinc_code"] == "4548-4" and 4 <= (row["value"] or 0) <= 14
    ]
    for row, other in zip(rng.sample(a1c_rows, 400), rng.sample(a1c_rows, 400)):
        if abs(row["value"] - other["value"]) >= 1.5:
            row.update(value=other["value"], observation_id="swapped")
    (patients,) = read_inputs(spark, large_hospital_dir, "patients")
    scores = anomalies.lab_anomaly_scores(
        create_df(spark, "observations", rows), patients
    )
    in_range = scores.where(
        "loinc_code = '4548-4' AND value BETWEEN 4 AND 14"
    ).toPandas()
    is_swapped = in_range.observation_id == "swapped"
    assert compute_auc(is_swapped.astype(int), in_range.score) >= 0.9
    assert in_range.is_anomaly[~is_swapped].mean() <= 0.02
    assert in_range.informed_by.mode()[0] == "glucose"
