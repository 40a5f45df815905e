"""Entry points that train and apply the models on a directory of Parquet tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlight.models import (
    anomalies,
    forecast,
    imputation,
    matching,
    profiles,
    risk,
    scoring,
)
from wardlight.scaling.scratch import new_scratch_path
from wardlight.sources.tables import read_clinical, read_inputs

_log = logging.getLogger(__name__)


def _save_model_and_get_scores(
    result: risk.RiskModelResult, features: dict[str, str], model_dir: str | None
) -> DataFrame:
    """Save the model to a directory that must not already exist, and return the scores."""
    spark = result.scores.sparkSession
    model_dir = model_dir or new_scratch_path(spark, "model")
    scoring.save_model(spark, result.model, features, model_dir)
    _log.info("Saved the model in %s", model_dir)
    return result.scores


def diabetes_risk_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold diabetes cohort probabilities and save a model for scoring new patients."""
    return _save_model_and_get_scores(
        risk.predict_diabetes_risk(read_clinical(spark, data_dir)),
        risk.DIABETES_FEATURES,
        model_dir,
    )


def acute_use_risk_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict acute care probabilities for the final study year from prior records and save the model."""
    return _save_model_and_get_scores(
        risk.predict_acute_use_risk(read_clinical(spark, data_dir)),
        risk.ACUTE_USE_FEATURES,
        model_dir,
    )


def score_new_patients(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score new patients with a saved diabetes model, training one first if `model_dir` is None."""
    if model_dir is None:
        model_dir = new_scratch_path(spark, "model")
        scoring.train_diabetes_model(spark, data_dir, model_dir)
    return scoring.score_delivered_patients(
        spark, data_dir, model_dir, new_scratch_path(spark, "scores")
    )


def impute_a1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate A1c for every patient with a glucose result."""
    return imputation.impute_a1c(
        *read_inputs(spark, data_dir, "observations", "patients")
    )


def similar_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each patient's five nearest neighbours by lab profile."""
    return profiles.similar_patients(*read_inputs(spark, data_dir, "observations"))


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by lab profile."""
    return profiles.patient_segments(*read_inputs(spark, data_dir, "observations"))


def encounter_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly encounter volume for the final study year."""
    return forecast.encounter_volume_forecast(
        *read_inputs(spark, data_dir, "encounters")
    )


def duplicate_patient_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlinked pairs of patient records with their probability of being duplicates."""
    inputs = read_inputs(spark, data_dir, "patients", "patient_links")
    return matching.duplicate_patient_matching(*inputs)


def lab_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a patient-specific anomaly score for each lab result."""
    return anomalies.lab_anomaly_scores(
        *read_inputs(spark, data_dir, "observations", "patients")
    )
