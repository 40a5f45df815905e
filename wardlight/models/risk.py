"""Risk models for diabetes cohort membership and next-year acute care use."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit

from wardlight.functions.dates import try_parse_date
from wardlight.functions.frames import alias_columns
from wardlight.functions.numbers import to_indicator
from wardlight.models.features import (
    age_and_gender,
    as_features,
    lab_means,
    plausible_value,
    results_of,
)
from wardlight.models.training import (
    cross_predict,
    learner,
    logistic_regression,
    predict,
)
from wardlight.operators.population.cohorts import (
    DIABETES,
    diagnosed_with,
    flag_diabetic_patients,
)
from wardlight.operators.population.findings import encounters_per_patient
from wardlight.scaling.concurrency import run_concurrently
from wardlight.scaling.scratch import materialize
from wardlight.schemas import CONDITIONS, ENCOUNTERS, OBSERVATIONS, Table, Tables
from wardlight.vocabulary import A1C, ACUTE_CLASSES, CREATININE, GLUCOSE, STUDY_END

# Fallback prediction when the training set is empty.
DEFAULT_PROBABILITY = 0.5

_DIABETES_LABS = {"a1c": A1C, "glucose": GLUCOSE, "creatinine": CREATININE}
_ACUTE_USE_LABS = {"a1c": A1C, "creatinine": CREATININE}
_PERSON_FEATURES = {
    "x_age": "age",
    "x_age_unknown": "age IS NULL",
    "x_female": "is_female",
}
# Lab features are piecewise linear between clinical thresholds, so risk can plateau beyond them.
DIABETES_FEATURES = {
    **_PERSON_FEATURES,
    "x_a1c_tested": "a1c IS NOT NULL",
    "x_a1c_tests": "log1p(n_a1c)",
    "x_a1c_borderline": "least(greatest(a1c - 5.7, 0), 0.8)",
    "x_a1c_raised": "least(greatest(a1c - 6.5, 0), 1)",
    "x_a1c_high": "greatest(a1c - 7.5, 0)",
    "x_glucose_only": "glucose IS NOT NULL AND a1c IS NULL",
    "x_glucose_raised": "least(greatest(glucose - 110, 0), 50)",
    "x_glucose_only_raised": "if(a1c IS NULL, least(greatest(glucose - 110, 0), 50), 0)",
    "x_creatinine": "ln(creatinine)",
    "x_visits": "log1p(n_encounters)",
}
ACUTE_USE_FEATURES = {
    **_PERSON_FEATURES,
    "x_no_visits": "n_visits = 0",
    "x_visits": "log1p(n_visits)",
    "x_recent_visits": "log1p(n_recent)",
    "x_acute_visits": "log1p(n_acute)",
    "x_diagnoses": "log1p(n_diagnoses)",
    "x_diabetes": "has_diabetes",
    "x_a1c_high": "greatest(a1c - 6.5, 0)",
    "x_creatinine": "ln(creatinine)",
}


class RiskModelResult(NamedTuple):
    """Per-patient scores and the fitted model, which is None if the training set was empty."""

    scores: DataFrame
    model: PipelineModel | None


def build_diabetes_features(tables: Tables, year: int = STUDY_END.year) -> DataFrame:
    """Build per-patient diabetes features from labs, visits and demographics, excluding diagnoses."""
    n_a1c = count(plausible_value(A1C)).alias("n_a1c")
    raw_features = (
        age_and_gender(tables["patients"], year)
        .join(
            lab_means(tables["observations"], _DIABETES_LABS, n_a1c),
            "patient_id",
            "left",
        )
        .join(encounters_per_patient(tables["encounters"]), "patient_id", "left")
    )
    return as_features(raw_features, DIABETES_FEATURES, "patient_id")


def build_diabetes_training_set(tables: Tables) -> DataFrame:
    """Materialize the diabetes features for all patients and add the `label` column."""
    flagged = materialize(
        flag_diabetic_patients(build_diabetes_features(tables), tables["conditions"])
    )
    return flagged.withColumn("label", col("is_diabetic"))


def fit_diabetes_model(examples: DataFrame) -> PipelineModel | None:
    """Fit the diabetes model on rows from `build_diabetes_training_set`; return None for empty input."""
    return learner(logistic_regression, list(DIABETES_FEATURES))(examples)


def predict_diabetes_risk(tables: Tables) -> RiskModelResult:
    """Predict each patient's out-of-fold probability of being in the diabetes cohort.

    The returned model is fitted on all patients and can score new ones from `build_diabetes_features`.
    """
    examples = build_diabetes_training_set(tables)
    fit = fit_diabetes_model
    predictions, model = run_concurrently(
        examples.sparkSession,
        lambda: cross_predict(fit, examples, DEFAULT_PROBABILITY),
        lambda: fit(examples),
    )
    return RiskModelResult(
        predictions.selectExpr("patient_id", "is_diabetic", "prediction AS score"),
        model,
    )


def build_acute_use_features(tables: Tables, years: Sequence[int]) -> DataFrame:
    """Build acute-use features per patient and `year` from rows with a valid date before that year.

    `label` indicates whether the patient had acute care that year. Each table is scanned once for all years.
    """
    join_keys = ["patient_id", "year"]
    exploded_years = explode(lit(list(years)))
    years_before = col("year") - F.year("day")

    def explode_by_year(df: DataFrame, table: Table) -> DataFrame:
        return df.withColumn("day", try_parse_date(table.date_column)).withColumn(
            "year", exploded_years
        )

    is_acute = col("encounter_class").isin(*ACUTE_CLASSES)
    is_prior = years_before > 0
    visits = (
        explode_by_year(tables["encounters"], ENCOUNTERS)
        .groupBy(*join_keys)
        .agg(
            *alias_columns(
                n_visits=count_if(is_prior),
                n_recent=count_if(years_before == 1),
                n_acute=count_if(is_prior & is_acute),
                label=F.max(to_indicator((years_before == 0) & is_acute)),
            )
        )
    )
    diagnoses = (
        explode_by_year(tables["conditions"], CONDITIONS)
        .filter(is_prior)
        .groupBy(*join_keys)
        .agg(
            *alias_columns(
                n_diagnoses=count("*"),
                has_diabetes=F.max(to_indicator(diagnosed_with(DIABETES))),
            )
        )
    )
    labs = (
        explode_by_year(
            results_of(tables["observations"], _ACUTE_USE_LABS), OBSERVATIONS
        )
        .filter(is_prior)
        .groupBy(*join_keys)
        .agg(
            *[
                avg(plausible_value(lab)).alias(name)
                for name, lab in _ACUTE_USE_LABS.items()
            ]
        )
    )
    demographics = age_and_gender(tables["patients"], max(years)).withColumn(
        "year", exploded_years
    )
    raw_features = demographics.withColumn("age", col("age") - max(years) + col("year"))
    for history in (visits, diagnoses, labs):
        raw_features = raw_features.join(history, join_keys, "left")
    raw_features = raw_features.fillna(0, ["n_visits", "label"])
    return as_features(
        raw_features,
        ACUTE_USE_FEATURES,
        *join_keys,
        "n_visits AS prior_encounters",
        "label"
    )


def predict_acute_use_risk(
    tables: Tables, year: int = STUDY_END.year
) -> RiskModelResult:
    """Return each patient's probability of emergency or inpatient care in `year` and the actual outcome.

    The model is trained on the previous year's outcomes to avoid data leakage from `year` onwards.
    """
    examples = materialize(build_acute_use_features(tables, [year - 1, year]))
    model = learner(logistic_regression, list(ACUTE_USE_FEATURES))(
        examples.filter(col("year") < year)
    )
    scores = predict(
        model, examples.filter(col("year") == year), DEFAULT_PROBABILITY
    ).selectExpr(
        "patient_id", "label AS had_acute", "prior_encounters", "prediction AS score"
    )
    return RiskModelResult(scores, model)
