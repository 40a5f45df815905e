"""Reproducible sampling for audits and studies, using seeded hashes that are independent of row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from wardlight.functions.dates import year_prefix
from wardlight.operators.population.cohorts import (
    get_demographics,
    flag_diabetic_patients,
)
from wardlight.scaling.ordering import RunningTotal, ordered_window
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import find_hot_keys, skew_join


def _seeded_hash(seed: int, *columns: str) -> Column:
    return xxhash64(lit(seed).cast("bigint"), *columns)


def chart_review_sample(
    encounters: DataFrame, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample up to `size` distinct encounters per year and class, with sampling weights.

    Spark applies the rank limit before the shuffle, so each task emits at most `size` rows per
    stratum. This holds for sizes up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    stratum = struct(year_prefix("encounter_start").alias("year"), "encounter_class")
    candidates = (
        encounters.filter("encounter_id IS NOT NULL")
        .select(stratum.alias("stratum"), "encounter_id")
        .distinct()
    )
    stratum_sizes = candidates.groupBy("stratum").agg(count("*").alias("stratum_size"))
    sample_window = Window.partitionBy("stratum").orderBy(
        _seeded_hash(seed, "stratum", "encounter_id"), "encounter_id"
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return (
        candidates.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
        .join(stratum_sizes, "stratum")
        .select("stratum.*", "encounter_id", "stratum_size", weight.alias("weight"))
    )


def matched_controls(
    patients: DataFrame, conditions: DataFrame, seed: int = 0
) -> DataFrame:
    """Match each diabetes patient to a control on gender and birth year, without replacement.

    Within each stratum, cases and controls are ranked separately by a seeded hash and joined on
    rank. Unmatched cases get a null `control_id`.
    """
    stratum_cols = ["gender", "birth_year"]
    partition_cols = [*stratum_cols, "is_diabetic"]
    demographics = (
        get_demographics(patients).select("patient_id", *stratum_cols).dropna()
    )
    candidates = materialize(
        flag_diabetic_patients(demographics, conditions).withColumn(
            "lot", _seeded_hash(seed, "patient_id")
        )
    )
    hot_keys = find_hot_keys(candidates, partition_cols)
    ranked = ordered_window(
        candidates,
        partition_cols,
        ["lot", "patient_id"],
        {"turn": RunningTotal()},
        hot_keys,
    )
    cases = ranked.filter("is_diabetic = 1").selectExpr(
        "patient_id AS case_id", *partition_cols, "turn"
    )
    controls = ranked.filter("is_diabetic = 0").selectExpr(
        "patient_id AS control_id", *stratum_cols, "turn"
    )
    control_counts = candidates.groupBy(*stratum_cols).agg(
        lit(1).alias("is_diabetic"), expr("count_if(is_diabetic = 0) AS n_controls")
    )
    return (
        skew_join(cases, control_counts, partition_cols, hot=hot_keys)
        .join(controls, [*stratum_cols, "turn"], "left")
        .select("case_id", *stratum_cols, "control_id", "n_controls")
    )
