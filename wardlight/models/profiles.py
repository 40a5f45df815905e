"""Nearest-neighbour search and k-means clustering on patient lab profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stddev_pop

from wardlight.models.features import lab_means
from wardlight.scaling.neighbours import nearest_neighbours
from wardlight.scaling.scratch import materialize
from wardlight.vocabulary import CREATININE, GLUCOSE, HEMOGLOBIN

PROFILE_LABS = {"glucose": GLUCOSE, "creatinine": CREATININE, "hemoglobin": HEMOGLOBIN}

_SCALED_COLUMNS = [f"scaled_{name}" for name in PROFILE_LABS]
# Means of equal values can differ by floating-point error, so treat variation this small as zero.
_MIN_STDDEV = 1e-12


def build_lab_profiles(observations: DataFrame) -> DataFrame:
    """Return raw and unit-variance lab means for patients who have all three profile labs."""
    means = materialize(lab_means(observations, PROFILE_LABS).dropna())
    stddevs = means.agg(*[stddev_pop(name) for name in PROFILE_LABS]).first()
    scales = [stddev if (stddev or 0) > _MIN_STDDEV else 1.0 for stddev in stddevs]
    return means.withColumns(
        {
            scaled_col: col(name) / scale
            for scaled_col, name, scale in zip(_SCALED_COLUMNS, PROFILE_LABS, scales)
        }
    )


def similar_patients(observations: DataFrame, k: int = 5) -> DataFrame:
    """Find the exact `k` nearest neighbours of each patient with a profile, using the scaled lab means."""
    profiles = build_lab_profiles(observations).withColumnRenamed("patient_id", "id")
    return nearest_neighbours(profiles, _SCALED_COLUMNS, k).withColumnRenamed(
        "id", "patient_id"
    )


def patient_segments(observations: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster the scaled profiles with k-means and return each patient's profile and `segment`."""
    profiles = build_lab_profiles(observations)
    # MLlib needs at least two distinct points to fit a model.
    if not any(
        profiles.agg(
            *[F.max(name) - F.min(name) > _MIN_STDDEV for name in _SCALED_COLUMNS]
        ).first()
    ):
        return profiles.select("patient_id", *PROFILE_LABS, lit(0).alias("segment"))
    features_df = VectorAssembler(
        inputCols=_SCALED_COLUMNS, outputCol="features"
    ).transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=60, tol=0.02, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).select("patient_id", *PROFILE_LABS, "segment")
