"""Prevalence and incidence by age, year and diagnosis hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from wardlight.functions.dates import try_parse_date
from wardlight.functions.frames import union_by_name
from wardlight.functions.numbers import total
from wardlight.operators.population.cohorts import get_demographics
from wardlight.scaling.graphs import transitive_closure
from wardlight.scaling.skew import skew_join, join_small_table
from wardlight.vocabulary import STUDY_END

_BAND_WIDTH = 10
_OLDEST_BAND = 90


def prevalence_by_age_and_gender(
    patients: DataFrame, conditions: DataFrame, year: int = STUDY_END.year
) -> DataFrame:
    """Compute each condition's prevalence among known patients by ten-year age band and gender."""
    age = year - col("birth_year")
    age_band = when(age >= 0, least(age - age % _BAND_WIDTH, lit(_OLDEST_BAND)))
    # Use a struct as the join key so that strata with a null age band or gender still match.
    patient_strata = get_demographics(patients).select(
        "patient_id", struct(age_band.alias("age_band"), "gender").alias("stratum")
    )
    stratum_sizes = patient_strata.groupBy("stratum").agg(
        count("*").alias("n_patients")
    )
    diagnoses = conditions.select("patient_id", "condition_display").dropna()
    return (
        skew_join(diagnoses, patient_strata, ["patient_id"], "inner")
        .groupBy("condition_display", "stratum")
        .agg(count_distinct("patient_id").alias("patients_affected"))
        .join(stratum_sizes, "stratum")
        .select("condition_display", "stratum.*", "n_patients", "patients_affected")
        .withColumn("prevalence_pct", expr("patients_affected * 100 / n_patients"))
    )


def condition_incidence_by_year(conditions: DataFrame) -> DataFrame:
    """Count newly diagnosed patients per condition and year, with a running total per condition."""
    onset_year = F.year(try_parse_date("onset_date")).alias("year")
    cumulative_window = Window.partitionBy("condition_display").orderBy("year")
    return (
        conditions.select("condition_display", "patient_id", onset_year)
        .filter("condition_display IS NOT NULL AND patient_id IS NOT NULL")
        .groupBy("condition_display", "patient_id")
        .agg(F.min("year").alias("year"))
        .filter("year IS NOT NULL")
        .groupBy("condition_display", "year")
        .agg(count("*").alias("new_patients"))
        .withColumn(
            "cumulative_patients", F.sum("new_patients").over(cumulative_window)
        )
    )


def prevalence_by_concept(conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Count patients per diagnosis code, both directly and including descendant codes.

    A patient is counted once per concept, even if multiple codes or paths roll up to it.
    """
    edges = concepts.selectExpr("snomed_code AS source", "parent_code AS target")
    ancestors = transitive_closure(edges).selectExpr(
        "source AS snomed_code", "target AS concept"
    )
    diagnoses = conditions.filter("snomed_code IS NOT NULL").select(
        "snomed_code", "patient_id"
    )
    # Treat a code that is missing from the hierarchy as a standalone concept.
    concept = coalesce("concept", "snomed_code")
    concept_patients = (
        join_small_table(diagnoses, ancestors, ["snomed_code"])
        .groupBy(concept.alias("concept"), "patient_id")
        .agg(bool_or(concept == col("snomed_code")).alias("direct"))
    )
    concept_codes = ancestors.select("concept", lit(1).alias("n_codes"))
    return (
        union_by_name([concept_patients, concept_codes])
        .groupBy(col("concept").alias("snomed_code"))
        .agg(
            greatest(total("n_codes"), lit(1)).alias("n_codes"),
            count(when(col("direct"), col("patient_id"))).alias("direct_patients"),
            count("patient_id").alias("total_patients"),
        )
    )
