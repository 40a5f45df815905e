"""Enforce primary and foreign key constraints by flagging the rows that violate them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, when

from wardlight.scaling.concurrency import parallel_map
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import HotKeys, find_hot_keys, skew_join
from wardlight.schemas import (
    CONDITIONS,
    ENCOUNTERS,
    OBSERVATIONS,
    PATIENTS,
    Table,
    Tables,
)


def enforce_keys(tables: Tables) -> dict[str, DataFrame]:
    """Deduplicate the four tables and add a rejection `reason`, which is null for valid rows.

    The reason is the first match among missing_id, conflicting_id, missing_patient, unknown_patient
    and unknown_encounter. Only valid rows count as parents, so rejections cascade.
    """
    spark = tables["patients"].sparkSession
    validated = {"patients": _add_rejection_reason(tables["patients"], PATIENTS, {})}
    parents = {"patient_id": validated["patients"]}
    child_tables = {table.name: table for table in (CONDITIONS, ENCOUNTERS)}
    validated |= parallel_map(
        spark,
        lambda name: _add_rejection_reason(tables[name], child_tables[name], parents),
        child_tables,
    )
    parents["encounter_id"] = validated["encounters"]
    validated["observations"] = _add_rejection_reason(
        tables["observations"], OBSERVATIONS, parents
    )
    return validated


def _versions(df: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate rows and add `count`, the number of distinct rows with the same key."""
    # One shuffle by key covers both steps. Hot keys are partitioned by the full row to avoid skew.
    regular_df = df.filter(~hot_keys.include([key])).repartition(key).distinct()
    regular_df = regular_df.withColumn(
        "count", count("*").over(Window.partitionBy(key))
    )
    hot_df = df.filter(hot_keys.include([key])).distinct()
    return regular_df.unionByName(
        skew_join(hot_df, hot_df.groupBy(key).count(), [key], hot=hot_keys)
    )


def _add_rejection_reason(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate one table's keys. `parents` maps each foreign key to its validated parent table."""
    hot_keys = parallel_map(
        df.sparkSession, lambda key: find_hot_keys(df, [key]), [table.key, *parents]
    )
    flagged_df = _versions(df.select(*table.columns), table.key, hot_keys[table.key])
    for foreign_key, parent_df in parents.items():
        valid_keys = parent_df.filter("reason IS NULL").select(
            foreign_key, lit(True).alias(f"{foreign_key}_found")
        )
        flagged_df = skew_join(
            flagged_df, valid_keys, [foreign_key], hot=hot_keys[foreign_key]
        )

    reason = when(col(table.key).isNull(), "missing_id").when(
        col("count") > 1, "conflicting_id"
    )
    if "patient_id" in parents:
        reason = reason.when(col("patient_id").isNull(), "missing_patient")
        reason = reason.when(col("patient_id_found").isNull(), "unknown_patient")
    if "encounter_id" in parents:
        is_orphan = col("encounter_id").isNotNull() & col("encounter_id_found").isNull()
        reason = reason.when(is_orphan, "unknown_encounter")
    return materialize(flagged_df.select(*table.columns, reason.alias("reason")))
