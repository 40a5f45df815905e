"""Compute patient-specific anomaly scores for lab results.

The model has three levels, each fitted by aggregation:

1. Each lab's values are robustly scaled around their median, with an asinh transform to compress the tails.
2. A patient's baseline for a lab is predicted from that lab's best single predictor: another lab,
   age or gender.
3. The prediction is updated toward the patient's other results for the lab, weighted by their count.

A result's score is its distance from that expectation, in predictive standard deviations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    mode,
    nullifzero,
    percentile_approx,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_pop,
    struct,
    to_json,
    var_pop,
    when,
)

from wardlight.functions.frames import alias_columns
from wardlight.models.features import age_and_gender
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import find_hot_keys, skew_join, join_small_table
from wardlight.vocabulary import CORE_LABS, STUDY_END

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349
# The asinh transform is linear up to about this many deviations, and logarithmic beyond.
_KNEE = 3
# Scaled values beyond this (about 13 deviations) are scored but excluded from model fitting.
_GROSS_ERROR_THRESHOLD = 6.5
# Number of results at which a patient's own variance gets the same weight as the lab's pooled variance.
_VARIANCE_PRIOR_WEIGHT = 20
_MIN_VARIANCE = 1e-3
_PREDICTORS = [*CORE_LABS, "age", "is_female"]


def _compute_robust_scales(results: DataFrame) -> DataFrame:
    """Compute each lab's robust `centre` and `spread`, and its most frequent `core` lab label."""
    core_lab = coalesce(
        *[
            when(col("lab_display") == lab.label, name)
            for name, lab in CORE_LABS.items()
        ],
        lit(""),
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], accuracy=1_000)
    spread = coalesce(
        nullifzero((quartiles[2] - quartiles[0]) / _NORMAL_IQR),
        nullifzero(stddev_pop("value")),
        lit(1.0),
    )
    return results.groupBy("lab").agg(
        *alias_columns(
            centre=quartiles[1], spread=spread, core=mode(core_lab, deterministic=True)
        )
    )


def _deduplicate_results(scaled: DataFrame) -> DataFrame:
    """Deduplicate to one scaled value (`own`) per patient, lab and result; null for a gross error."""
    mean_valid_level = avg(
        when(F.abs("level") <= _GROSS_ERROR_THRESHOLD, col("level"))
    ).alias("own")
    return (
        scaled.filter("patient_id IS NOT NULL")
        .groupBy("patient_id", "lab", "core", "result")
        .agg(mean_valid_level)
    )


def _aggregate_patient_histories(
    deduplicated: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return the count, sum and sum of squares of scaled values per patient and lab, with all predictors."""
    level = col("own")
    stats = deduplicated.groupBy("patient_id", "lab", "core").agg(
        *alias_columns(n=count(level), total=F.sum(level), squares=F.sum(level * level))
    )

    def core_lab_mean(name: str) -> Column:
        return F.expr(
            f"sum(total) FILTER (WHERE core = '{name}') / sum(n) FILTER (WHERE core = '{name}')"
        )

    core_means = stats.groupBy("patient_id").agg(
        *[core_lab_mean(name).alias(name) for name in CORE_LABS]
    )
    patient_features = core_means.join(
        age_and_gender(patients, STUDY_END.year), "patient_id", "left"
    )
    # Exclude each lab from its own predictors to avoid target leakage.
    predictors = [
        when(col("core") != name, col(name).cast("double")) for name in _PREDICTORS
    ]
    return stats.join(patient_features, "patient_id").select(
        "patient_id",
        "lab",
        "n",
        "total",
        "squares",
        array(*predictors).alias("predictors"),
    )


def _fit_lab_models(histories: DataFrame) -> DataFrame:
    """Estimate each lab's within- and between-patient variance and a linear regression on its best predictor."""
    patient_mean = F.expr("total / n")
    fits = (
        histories.filter("n > 0")
        .select("*", posexplode("predictors").alias("predictor", "x"))
        .groupBy("lab", "predictor")
        .agg(
            *alias_columns(
                within=F.expr(
                    "try_divide(sum(squares - total * total / n), sum(n - 1))"
                ),
                thinness=F.expr("avg(1 / n)"),
                mean=avg(patient_mean),
                variance=var_pop(patient_mean),
                pairs=count("x"),
                r2=regr_r2(patient_mean, "x"),
                slope=regr_slope(patient_mean, "x"),
                intercept=regr_intercept(patient_mean, "x"),
            )
        )
    )
    within_variance = greatest(coalesce("within", lit(1.0)), lit(_MIN_VARIANCE))
    # With no true correlation, pairs * r2 is about 1. Require a much higher value to use a regression.
    test_statistic = F.expr("if(pairs * r2 > 10, pairs * r2, NULL)")
    regression = struct(
        "predictor", "slope", "intercept", F.expr("r2 * variance AS explained")
    )
    return fits.groupBy("lab").agg(
        *alias_columns(
            mean=F.max("mean"),
            within=F.max(within_variance),
            between=F.max(col("variance") - within_variance * col("thinness")),
            line=max_by(regression, test_statistic),
        )
    )


def lab_anomaly_scores(
    observations: DataFrame, patients: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each result that has a code and a finite value, with its `expected_value`, `score` and `is_anomaly`.

    Scoring is leave-one-out: a result is excluded from its own history and counts once in that of the
    others. Rows are duplicates of one result if they share an id or, without an id, a date and value.
    """
    result_key = coalesce(
        "observation_id", to_json(struct("effective_date", "value"))
    ).alias("result")
    results = observations.filter(
        col("loinc_code").isNotNull() & (F.abs("value") < float("inf"))
    ).select(
        "observation_id",
        "patient_id",
        struct("loinc_code", "unit").alias("lab"),
        "lab_display",
        "value",
        result_key,
    )
    scaled = join_small_table(
        results.drop("lab_display"),
        materialize(_compute_robust_scales(results)),
        ["lab"],
        "inner",
    )
    scaled = scaled.withColumn(
        "level", F.expr(f"{_KNEE} * asinh((value - centre) / spread / {_KNEE})")
    )
    deduplicated = materialize(_deduplicate_results(scaled))
    histories = materialize(_aggregate_patient_histories(deduplicated, patients))
    join_keys = ["patient_id", "lab", "result"]
    with_history = skew_join(
        deduplicated.drop("core"), histories, ["patient_id", "lab"]
    )
    joined = skew_join(
        scaled, with_history, join_keys, hot=find_hot_keys(results, join_keys)
    )
    scoring_exprs = {
        "n_history": "coalesce(n, 0) - int(own IS NOT NULL)",
        "others": "coalesce(total, 0) - coalesce(own, 0)",
        "scatter": "squares - coalesce(own * own, 0) - try_divide(others * others, n_history)",
        "predicted": "line.intercept + line.slope * predictors[line.predictor]",
        "unexplained": "`between` - if(predicted IS NULL, 0, line.explained)",
        "prior_weight": f"coalesce(within / greatest(unexplained, {_MIN_VARIANCE}), 1)",
        "expected": "(prior_weight * coalesce(predicted, mean, 0) + others) / (prior_weight + n_history)",
        "noise": f"({_VARIANCE_PRIOR_WEIGHT} * coalesce(within, 1) + coalesce(scatter, 0))"
        f" / ({_VARIANCE_PRIOR_WEIGHT} + greatest(n_history - 1, 0))",
        "score": "abs(level - expected) / sqrt(noise * (1 + 1 / (prior_weight + n_history)))",
    }
    scored = join_small_table(
        joined, materialize(_fit_lab_models(histories)), ["lab"]
    ).selectExpr("*", *[f"{expr} AS {name}" for name, expr in scoring_exprs.items()])
    return scored.select(
        "observation_id",
        "patient_id",
        "lab.*",
        "value",
        F.expr(
            f"centre + spread * {_KNEE} * sinh(expected / {_KNEE}) AS expected_value"
        ),
        "n_history",
        when(
            col("predicted").isNotNull(), lit(_PREDICTORS)[col("line.predictor")]
        ).alias("informed_by"),
        "score",
        (col("score") >= threshold).alias("is_anomaly"),
    )
