"""Impute A1c from glucose, so that untested patients can be included in studies."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, when

from wardlight.functions.numbers import clip
from wardlight.models.features import (
    age_and_gender,
    as_features,
    lab_means,
    plausible_value,
)
from wardlight.models.training import cross_predict, learner
from wardlight.scaling.scratch import materialize
from wardlight.vocabulary import A1C, GLUCOSE, STUDY_END

# The upper end of the normal range, used when no other patient has both labs.
_FALLBACK_ESTIMATE = 5.7

# A mean of few results is less reliable, so glucose divided by the result count is also a feature.
FEATURES = {
    "x_glucose": "level - 100",
    "x_glucose_high": "greatest(level - 160, 0)",
    "x_glucose_uncertain": "(level - 100) / nullifzero(n_levels)",
    "x_few_results": "1 / nullifzero(n_levels)",
    "x_age": "age - 50",
    "x_female": "is_female",
}


def impute_a1c(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the mean glucose, observed A1c and estimated A1c of every patient with a glucose result.

    Each estimate comes from a regression fitted on other patients only, so where A1c was also
    observed, the difference measures the out-of-sample error.
    """
    # Exclude rows with the A1c code, even if labelled as glucose, to avoid target leakage.
    glucose = when(~col("loinc_code").eqNullSafe(A1C.code), plausible_value(GLUCOSE))
    labs = lab_means(
        observations,
        {"mean_glucose": GLUCOSE, "label": A1C},
        avg(glucose).alias("level"),
        count(glucose).alias("n_levels"),
    )
    with_demographics = labs.filter("mean_glucose IS NOT NULL").join(
        age_and_gender(patients, STUDY_END.year), "patient_id", "left"
    )
    examples = materialize(
        as_features(with_demographics, FEATURES, "patient_id", "mean_glucose", "label")
    )
    fit = learner(
        lambda n_examples: LinearRegression(solver="normal", regParam=1 / n_examples),
        list(FEATURES),
    )
    return cross_predict(fit, examples, _FALLBACK_ESTIMATE).select(
        "patient_id",
        "mean_glucose",
        col("label").alias("observed_a1c"),
        clip(col("prediction"), A1C.low, A1C.high).alias("estimated_a1c"),
    )
