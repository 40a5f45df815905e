"""Build an SCD Type 2 history of demographics from repeated deliveries of the same patient."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wardlight.operators.ingest.flatten import flatten_records
from wardlight.scaling.ordering import AdjacentValue, RunningTotal, ordered_window
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import find_hot_keys
from wardlight.schemas import PATIENTS

# Sort key for delivered resources, oldest first.
DELIVERY_ORDER = ("received_at", "line_id", "entry_index")


def demographic_history(lines: DataFrame) -> DataFrame:
    """Return one row per patient and version, valid from when it was received until the next version.

    A new version starts whenever a delivery differs from the previous one, even if it reverts to
    earlier values.
    """
    partition_keys = ["patient_id"]
    deliveries = materialize(
        flatten_records(lines, [PATIENTS])
        .filter("patient_id IS NOT NULL")
        .select(
            "patient_id",
            *DELIVERY_ORDER,
            struct(*PATIENTS.columns[1:]).alias("details")
        )
    )
    hot_keys = find_hot_keys(deliveries, partition_keys)
    changes = (
        ordered_window(
            deliveries,
            partition_keys,
            DELIVERY_ORDER,
            {"earlier": AdjacentValue("details")},
            hot_keys,
        )
        .filter("details IS DISTINCT FROM earlier")
        .drop("earlier")
    )
    measures = {
        "version": RunningTotal(),
        "valid_to": AdjacentValue("received_at", after=True),
    }
    return ordered_window(
        changes, partition_keys, DELIVERY_ORDER, measures, hot_keys
    ).select(
        "patient_id",
        col("version").cast("int"),
        "details.*",
        col("received_at").alias("valid_from"),
        "valid_to",
    )
