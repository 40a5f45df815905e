"""Entry points that run the longitudinal operators on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.longitudinal import diabetes, kidney, results, timeline, visits
from wardlight.sources.tables import read_inputs


def standardize_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every lab result to its standard unit and add a plausibility flag."""
    inputs = read_inputs(spark, data_dir, "observations", "lab_catalog")
    return results.standardize_lab_results(*inputs)


def latest_labs_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest value for each of the five core labs."""
    inputs = read_inputs(spark, data_dir, "patients", "observations", "lab_catalog")
    return results.latest_labs_per_patient(*inputs)


def a1c_control_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tested and poorly controlled diabetes patients per year."""
    return diabetes.a1c_control_by_year(
        *read_inputs(spark, data_dir, "conditions", "observations")
    )


def overdue_a1c_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diabetes patients who are overdue for an A1c test."""
    inputs = read_inputs(spark, data_dir, "conditions", "observations", "patients")
    return diabetes.overdue_a1c_tests(*inputs)


def undiagnosed_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with A1c results in the diabetic range but no recorded diagnosis."""
    inputs = read_inputs(spark, data_dir, "observations", "conditions", "patients")
    return diabetes.undiagnosed_diabetes(*inputs)


def a1c_slope_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's annual rate of change in A1c."""
    return diabetes.a1c_slope_per_patient(*read_inputs(spark, data_dir, "observations"))


def a1c_around_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize A1c in the year before and the year after the first diabetes diagnosis."""
    inputs = read_inputs(spark, data_dir, "conditions", "observations")
    return diabetes.a1c_around_diagnosis(*inputs)


def last_a1c_at_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest A1c as of each encounter date."""
    inputs = read_inputs(spark, data_dir, "encounters", "observations")
    return diabetes.last_a1c_at_encounter(*inputs)


def creatinine_rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a patient's creatinine had risen by at least 50% within a week."""
    return kidney.creatinine_rise_alerts(*read_inputs(spark, data_dir, "observations"))


def kidney_function_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adult's kidney function stage and whether any impairment is chronic."""
    inputs = read_inputs(spark, data_dir, "observations", "patients", "lab_catalog")
    return kidney.kidney_function_stages(*inputs)


def acute_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day return rate for acute visits."""
    return visits.acute_return_rate(*read_inputs(spark, data_dir, "encounters"))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's encounters into episodes of care."""
    return visits.care_episodes(*read_inputs(spark, data_dir, "encounters"))


def frequent_emergency_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with emergency visits on at least four days within a rolling year."""
    return visits.frequent_emergency_users(*read_inputs(spark, data_dir, "encounters"))


def time_to_first_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate admission-free survival for patients with and without diabetes."""
    return visits.time_to_first_admission(
        *read_inputs(spark, data_dir, "encounters", "conditions")
    )


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each patient's visits, diagnoses and lab results into one numbered timeline."""
    inputs = read_inputs(spark, data_dir, "encounters", "conditions", "observations")
    return timeline.patient_timeline(*inputs)
