"""Maintain a per-patient summary incrementally as deliveries are appended, without scanning history.

The warehouse stores the counts along with every distinct record id counted. Both tables are clustered
by patient. Each delivery's ids are looked up, and only new ones are added to the patient counts. The
ids of a patient with a hot key are spread across multiple tasks and files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from wardlight.functions.frames import union_by_name
from wardlight.functions.numbers import total
from wardlight.operators.ingest.flatten import (
    split_into_tables,
    flatten_records,
    build_record_index,
)
from wardlight.operators.population.cohorts import RECORD_COUNTS
from wardlight.scaling.scratch import materialize, scratch_scope
from wardlight.schemas import PATIENTS
from wardlight.sources.warehouse import (
    FILE_COLUMN,
    KeyClusteredTable,
    TablePatch,
    ProgressCallback,
    Warehouse,
)

SUMMARY = "patient_record_counts"
COUNTED_IDS = "patient_record_ids"
SUMMARY_TABLES = (SUMMARY, COUNTED_IDS)

_ID_COLUMNS = ["patient_id", "table_name", "record_id"]
# Count rows for unregistered patients too, since the patient record may arrive late.
_COUNTS = {"registered": PATIENTS, **RECORD_COUNTS}


def _select_record_ids(records: DataFrame) -> DataFrame:
    return records.select(*_ID_COLUMNS).dropna()


def _count_records_per_patient(record_ids: DataFrame) -> DataFrame:
    counts = [
        count_if(col("table_name") == table.name).alias(name)
        for name, table in _COUNTS.items()
    ]
    return record_ids.groupBy("patient_id").agg(*counts)


def patient_summary(warehouse: Warehouse) -> DataFrame:
    """Return the stored counts per registered patient. `outcome` shows how the latest release affected them."""
    outcome = when(col("release") == warehouse.release, col("outcome")).otherwise(
        "same"
    )
    registered = warehouse.table(SUMMARY).filter("registered > 0")
    return registered.select("patient_id", *RECORD_COUNTS, outcome.alias("outcome"))


@scratch_scope()
def save_patient_summary(warehouse: Warehouse) -> DataFrame:
    """Recompute all patient record counts and recluster the summary tables for their current size."""
    record_ids = _select_record_ids(build_record_index(warehouse.clinical_tables()))
    staged_ids = warehouse.stage(
        COUNTED_IDS, KeyClusteredTable(record_ids, ["patient_id"], distinct=True)
    )
    counts = _count_records_per_patient(staged_ids.rows).withColumns(
        {"outcome": lit("new"), "release": lit(warehouse.release + 1)}
    )
    warehouse.update(
        {
            COUNTED_IDS: staged_ids,
            SUMMARY: KeyClusteredTable(materialize(counts), ["patient_id"]),
        }
    )
    return patient_summary(warehouse)


@scratch_scope()
def append_bundles(
    warehouse: Warehouse,
    lines: DataFrame,
    delivery: str,
    progress: ProgressCallback | None = None,
) -> DataFrame:
    """Append a named delivery and refresh the summary in a single release, then return the summary.

    `outcome` shows whether a patient is new, changed or the same. Duplicate records and replayed
    deliveries do not affect the counts. If the summary is missing, or was invalidated by a merge or
    lab feed, it is rebuilt first.
    """
    if SUMMARY not in warehouse.table_names:
        save_patient_summary(warehouse)
    if warehouse.has_delivery(delivery):
        return patient_summary(warehouse).withColumn("outcome", lit("same"))
    records = materialize(
        flatten_records(lines.select("payload")), partition_by="table_name"
    )
    incoming_ids = materialize(_select_record_ids(records).distinct())
    new_ids = materialize(
        incoming_ids.join(
            warehouse.find(COUNTED_IDS, incoming_ids), _ID_COLUMNS, "left_anti"
        )
    )
    existing_counts = materialize(
        warehouse.find(SUMMARY, new_ids.select("patient_id").distinct())
    )
    was_registered = expr(f"bool_or({FILE_COLUMN} IS NOT NULL AND registered > 0)")
    updated_counts = (
        union_by_name([existing_counts, _count_records_per_patient(new_ids)])
        .groupBy("patient_id")
        .agg(
            *[total(name).alias(name) for name in _COUNTS],
            when(was_registered, "changed").otherwise("new").alias("outcome"),
            lit(warehouse.release + 1).alias("release"),
        )
    )
    changes = {name: TablePatch(df) for name, df in split_into_tables(records).items()}
    changes |= {
        COUNTED_IDS: TablePatch(new_ids),
        SUMMARY: TablePatch(
            updated_counts, existing_counts.select("patient_id", FILE_COLUMN)
        ),
    }
    warehouse.update(changes, progress=progress, delivery=delivery)
    return patient_summary(warehouse)
