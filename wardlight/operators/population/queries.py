"""Entry points that run the population operators on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.population import (
    cohorts,
    comorbidity,
    findings,
    identity,
    prevalence,
    sampling,
    sketches,
    utilization,
)
from wardlight.sources.tables import read_clinical, read_inputs


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics and record counts for each patient."""
    return cohorts.patient_summary(read_clinical(spark, data_dir))


def diabetes_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with a diagnosis labelled as diabetes."""
    return cohorts.diabetes_cohort(*read_inputs(spark, data_dir, "conditions"))


def a1c_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's A1c results in chronological order, flagged by cohort."""
    return cohorts.a1c_trend(
        *read_inputs(spark, data_dir, "observations", "conditions")
    )


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 conditions by patient count."""
    return findings.condition_prevalence(
        *read_inputs(spark, data_dir, "conditions", "patients")
    )


def encounter_volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by year and class."""
    return findings.encounter_volume_by_year(
        *read_inputs(spark, data_dir, "encounters")
    )


def encounter_volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot yearly encounter counts on the four standard classes."""
    return findings.encounter_volume_pivot(*read_inputs(spark, data_dir, "encounters"))


def labs_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean A1c and glucose by diabetes status."""
    return findings.labs_by_cohort(
        *read_inputs(spark, data_dir, "observations", "conditions")
    )


def encounter_rate_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight conditions whose patients have the most encounters."""
    inputs = read_inputs(spark, data_dir, "conditions", "encounters")
    return findings.encounter_rate_by_condition(*inputs)


def demographic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients by race and gender."""
    return findings.demographic_breakdown(*read_inputs(spark, data_dir, "patients"))


def emergency_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of emergency encounters per year."""
    return findings.emergency_rate_by_year(*read_inputs(spark, data_dir, "encounters"))


def cohort_a1c_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the diabetes cohort's A1c results in a single row."""
    observations, conditions = read_inputs(
        spark, data_dir, "observations", "conditions"
    )
    return findings.cohort_a1c_stats(observations, cohorts.diabetes_cohort(conditions))


def high_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest utilizers in the top decile."""
    return findings.high_utilizers(
        *read_inputs(spark, data_dir, "encounters", "patients")
    )


def labs_per_encounter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of lab results per encounter for each encounter class."""
    inputs = read_inputs(spark, data_dir, "encounters", "observations")
    return findings.labs_per_encounter_class(*inputs)


def prevalence_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each condition's prevalence by age band and gender."""
    inputs = read_inputs(spark, data_dir, "patients", "conditions")
    return prevalence.prevalence_by_age_and_gender(*inputs)


def condition_incidence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly diagnosed patients per condition and year."""
    return prevalence.condition_incidence_by_year(
        *read_inputs(spark, data_dir, "conditions")
    )


def prevalence_by_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per diagnosis code, rolled up the concept hierarchy."""
    inputs = read_inputs(spark, data_dir, "conditions", "condition_concepts")
    return prevalence.prevalence_by_concept(*inputs)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring diagnosis pairs with their lift."""
    return comorbidity.comorbidity_pairs(*read_inputs(spark, data_dir, "conditions"))


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent diagnosis itemsets of any size."""
    return comorbidity.frequent_condition_sets(
        *read_inputs(spark, data_dir, "conditions")
    )


def utilization_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters and patients for every combination of year, class, gender and race."""
    return utilization.utilization_cube(
        *read_inputs(spark, data_dir, "encounters", "patients")
    )


def utilization_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's yearly percentile rank by encounter count."""
    return utilization.utilization_rank(*read_inputs(spark, data_dir, "encounters"))


def chart_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 encounters per year and class for a manual audit."""
    return sampling.chart_review_sample(*read_inputs(spark, data_dir, "encounters"))


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each diabetes patient to a control of the same gender and birth year."""
    return sampling.matched_controls(
        *read_inputs(spark, data_dir, "patients", "conditions")
    )


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each lab by diabetes status."""
    inputs = read_inputs(spark, data_dir, "observations", "conditions")
    return sketches.approx_lab_quantiles(*inputs)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one master ID to all records that are linked as the same person."""
    inputs = read_inputs(spark, data_dir, "patients", "patient_links")
    return identity.patient_identity_clusters(*inputs)


def person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per person, aggregating across linked patient records."""
    links = read_inputs(spark, data_dir, "patient_links")
    return identity.person_summary(read_clinical(spark, data_dir), *links)
