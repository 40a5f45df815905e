"""Train and save the diabetes model, and score patients using only the saved artifacts."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wardlight.models import risk
from wardlight.models.features import lab_means
from wardlight.models.training import predict
from wardlight.operators.ingest.flatten import split_into_tables, flatten_records
from wardlight.operators.population.cohorts import flag_diabetic_patients
from wardlight.scaling.scratch import materialize, scratch_scope
from wardlight.schemas import Tables
from wardlight.sources import files
from wardlight.sources.tables import read_clinical, read_inputs, write_tables
from wardlight.vocabulary import A1C

SCORES_TABLE = "diabetes_scores"

_FEATURES_FILE = "features.json"


def save_model(
    spark: SparkSession,
    model: PipelineModel | None,
    features: dict[str, str],
    model_dir: str,
) -> None:
    """Save a model and its feature expressions to a new directory. A None model means no training data."""
    if model is not None:
        model.save(str(model_dir))
    metadata = {"trained": model is not None, "features": features}
    files.write_json(
        spark, files.join(model_dir, _FEATURES_FILE), metadata, overwrite=False
    )


def load_model(
    spark: SparkSession, features: dict[str, str], model_dir: str
) -> PipelineModel | None:
    """Load a model written by `save_model`. Raise if it is missing or its features do not match."""
    metadata = files.read_json(spark, files.join(model_dir, _FEATURES_FILE))
    if metadata is None:
        raise FileNotFoundError(f"No saved model in {model_dir}")
    if metadata["features"] != features:
        raise ValueError(f"The model in {model_dir} was trained on other features.")
    return PipelineModel.load(str(model_dir)) if metadata["trained"] else None


@scratch_scope()
def train_diabetes_model(spark: SparkSession, tables_dir: str, model_dir: str) -> None:
    """Fit the diabetes model on all patients in the flat tables under `tables_dir` and save it."""
    model = risk.fit_diabetes_model(
        risk.build_diabetes_training_set(read_clinical(spark, tables_dir))
    )
    save_model(spark, model, risk.DIABETES_FEATURES, model_dir)


def score_patients(model: PipelineModel | None, tables: Tables) -> DataFrame:
    """Score each patient from their own rows only, returning the `score`, label and mean A1c."""
    scores = predict(
        model, risk.build_diabetes_features(tables), risk.DEFAULT_PROBABILITY
    )
    return (
        flag_diabetic_patients(scores, tables["conditions"])
        .join(lab_means(tables["observations"], {"a1c": A1C}), "patient_id", "left")
        .selectExpr(
            "patient_id",
            "is_diabetic",
            "coalesce(a1c, 0D) AS baseline",
            "prediction AS score",
        )
    )


@scratch_scope()
def score_delivered_patients(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Use a saved model to score patients in `bundle_lines` who are not yet in `patients`."""
    model = load_model(spark, risk.DIABETES_FEATURES, model_dir)
    lines, existing_patients = read_inputs(spark, data_dir, "bundle_lines", "patients")
    incoming_tables = split_into_tables(
        materialize(flatten_records(lines.select("payload")), partition_by="table_name")
    )
    scores = score_patients(model, incoming_tables).join(
        existing_patients.select("patient_id").distinct(), "patient_id", "left_anti"
    )
    return write_tables({SCORES_TABLE: scores}, output_dir)[SCORES_TABLE]
