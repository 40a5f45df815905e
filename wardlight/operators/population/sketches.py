"""Approximate aggregations using bounded-size sketches, for queries run too often to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from wardlight.functions.dates import year_prefix
from wardlight.operators.population.cohorts import flag_diabetic

QUANTILES = {"p025": 0.025, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p975": 0.975}


def patient_sketches(observations: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of patient IDs per lab and year.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    # Hash the ID first because the sketch ignores empty strings.
    patient_sketch = hll_sketch_agg(xxhash64("patient_id"), precision)
    return (
        observations.filter(
            "patient_id IS NOT NULL AND loinc_code IS NOT NULL AND effective_date IS NOT NULL"
        )
        .groupBy("loinc_code", year_prefix("effective_date").alias("year"))
        .agg(count("*").alias("n_rows"), patient_sketch.alias("patients"))
    )


def estimate_patient_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients per lab and year, per lab, per year and overall."""
    return sketches.cube("loinc_code", "year").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )


def approx_lab_quantiles(
    observations: DataFrame, conditions: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate quantiles by lab, unit and diabetes status, with a rank error of at most n / accuracy."""
    lab_results = observations.filter(
        "loinc_code IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)"
    )
    group_cols = ["loinc_code", "unit", "is_diabetic"]
    quantiles = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        flag_diabetic(
            lab_results.select("patient_id", "loinc_code", "unit", "value"), conditions
        )
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            *group_cols,
            "n",
            *[col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
