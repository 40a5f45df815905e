"""Kidney function from creatinine results: acute injury and chronic disease."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    lit,
    lower,
    max_by,
    when,
    year,
)

from wardlight.operators.longitudinal.calendars import patient_day_window
from wardlight.operators.longitudinal.results import (
    get_catalogued_results,
    get_dated_results,
    exclude_entered_in_error,
)
from wardlight.operators.population.cohorts import get_demographics
from wardlight.vocabulary import CREATININE, STUDY_END

# Ensures a rise of exactly `factor` qualifies, even though 1.5 * 0.8 exceeds 1.2 in floating point.
_TOLERANCE = 1e-9
# Minimum eGFR for each kidney function stage, in mL/min per 1.73 square metres.
STAGES = {"G1": 90, "G2": 60, "G3a": 45, "G3b": 30, "G4": 15, "G5": 0}
_ADULT_AGE = 18


def creatinine_rise_alerts(
    observations: DataFrame, factor: float = 1.5, lookback_days: int = 7
) -> DataFrame:
    """Return patient days whose peak creatinine is at least `factor` times the lookback window's minimum."""
    lookback_window = patient_day_window().rangeBetween(-lookback_days, -1)
    return (
        get_dated_results(
            observations.filter(col("unit") == CREATININE.unit), CREATININE
        )
        .groupBy("patient_id", "day")
        .agg(F.max("value").alias("peak_value"), F.min("value").alias("low_value"))
        .select(
            "patient_id",
            col("day").cast("string").alias("effective_date"),
            "peak_value",
            F.min("low_value").over(lookback_window).alias("baseline_value"),
        )
        .filter(col("peak_value") >= factor * col("baseline_value") - _TOLERANCE)
    )


def compute_egfr(creatinine: Column, age: Column, is_female: Column) -> Column:
    """Estimate the glomerular filtration rate from creatinine in mg/dL using the CKD-EPI 2021 equation."""
    ratio = creatinine / when(is_female, 0.7).otherwise(0.9)
    exponent = when(ratio > 1, -1.2).when(is_female, -0.241).otherwise(-0.302)
    return (
        142
        * F.pow(ratio, exponent)
        * F.pow(0.9938, age)
        * when(is_female, 1.012).otherwise(1)
    )


def kidney_function_stages(
    observations: DataFrame,
    patients: DataFrame,
    catalog: DataFrame,
    as_of: date = STUDY_END,
    chronic_days: int = 90,
) -> DataFrame:
    """Return each adult's latest eGFR and stage, and the start date of any ongoing run below 60.

    `chronic` is true if that run's results span at least `chronic_days`. Same-day results are averaged.
    All catalog units are accepted; results entered in error or dated after `as_of` are ignored.
    The equation is only defined for female and male patients, so others are excluded.
    """
    gender = lower("gender")
    demographics = get_demographics(patients).filter(gender.isin("female", "male"))
    age = year("day") - col("birth_year")
    day = col("day")
    egfr = col("egfr")
    last_normal_day = F.max(when(egfr >= STAGES["G2"], day)).over(
        Window.partitionBy("patient_id")
    )
    stage = coalesce(
        *[when(egfr >= min_egfr, name) for name, min_egfr in STAGES.items()]
    )
    return (
        get_catalogued_results(
            exclude_entered_in_error(observations), catalog, CREATININE
        )
        .filter(day <= as_of)
        .groupBy("patient_id", "day")
        .agg(avg("value").alias("value"))
        .join(demographics, "patient_id")
        .filter(age >= _ADULT_AGE)
        .withColumn("egfr", compute_egfr(col("value"), age, gender == "female"))
        .withColumn("still_low", coalesce(day > last_normal_day, lit(True)))
        .groupBy("patient_id")
        .agg(
            F.max("day").alias("day"),
            max_by("egfr", "day").alias("egfr"),
            F.min(when(col("still_low"), day)).alias("low_since"),
        )
        .select(
            "patient_id",
            day.cast("string").alias("last_date"),
            "egfr",
            stage.alias("stage"),
            col("low_since").cast("string"),
            coalesce(datediff("day", "low_since") >= chronic_days, lit(False)).alias(
                "chronic"
            ),
        )
    )
