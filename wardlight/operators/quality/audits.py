"""Detailed audits that trace quality issues to specific sites, references, dates, IDs and labels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from wardlight.functions.dates import is_partial_date, try_parse_date
from wardlight.functions.frames import union_by_name
from wardlight.functions.numbers import total
from wardlight.operators.ingest.flatten import flatten_records
from wardlight.operators.quality.rules import MISSING_VALUE_THRESHOLDS, REQUIRED_COLUMNS
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import skew_join, join_small_table
from wardlight.schemas import CLINICAL_TABLES, Tables
from wardlight.vocabulary import STUDY_END


def quality_by_site(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Count total, incomplete and orphaned rows per source site and table.

    A patient is known if they exist in `patients` or were delivered by any site. The status is
    based on the unrounded percentage of incomplete rows.
    """
    table_name = col("table_name")
    row_count = col("n")
    is_incomplete = coalesce(
        *[
            when(table_name == name, expr(" OR ".join(f"{c} IS NULL" for c in columns)))
            for name, columns in REQUIRED_COLUMNS.items()
        ]
    )
    # This feeds both sides of the join below, so materialize it to decode the bundles only once.
    record_counts = materialize(
        flatten_records(lines.select("source_site", "payload"))
        .groupBy("source_site", "table_name", "patient_id")
        .agg(count("*").alias("n"), count_if(is_incomplete).alias("n_incomplete"))
    )
    known_patients = (
        record_counts.filter(table_name == "patients")
        .select("patient_id")
        .union(patients.select("patient_id"))
        .distinct()
        .withColumn("known", lit(True))
    )
    is_orphan = col("patient_id").isNotNull() & col("known").isNull()
    return (
        record_counts.join(known_patients, "patient_id", "left")
        .groupBy("source_site", "table_name")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum("n_incomplete").alias("n_incomplete"),
            total(when(is_orphan, row_count)).alias("n_orphans"),
        )
        .withColumn(
            "status",
            MISSING_VALUE_THRESHOLDS.status(expr("n_incomplete * 100 / n_rows")),
        )
    )


def encounter_link_audit(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Count each lab's results by the validity of their encounter reference.

    `verdict` is one of no_link, unknown_encounter, ok, patient_missing or other_patient (the result
    references another patient's encounter).
    """
    has_encounter_id = col("encounter_id").isNotNull()
    encounter_keys = encounters.filter(has_encounter_id).select(
        "encounter_id", "patient_id"
    )
    encounter_patient_pairs = encounter_keys.distinct().withColumn("own", lit(True))
    known_encounters = encounter_keys.groupBy("encounter_id").agg(
        (count("patient_id") > 0).alias("assigned")
    )
    lab_results = observations.select("loinc_code", "encounter_id", "patient_id")

    # Drop the IDs of matched results and pre-aggregate so that few rows reach the second join.
    link_counts = (
        skew_join(lab_results, encounter_patient_pairs, ["encounter_id", "patient_id"])
        .groupBy(
            "loinc_code",
            "own",
            when(col("own").isNull(), col("encounter_id")).alias("encounter_id"),
            col("patient_id").isNull().alias("anonymous"),
        )
        .agg(count("*").alias("n"))
    )
    verdict = (
        when(col("own"), "ok")
        .when(~has_encounter_id, "no_link")
        .when(col("assigned").isNull(), "unknown_encounter")
        .when(col("anonymous") | ~col("assigned"), "patient_missing")
        .otherwise("other_patient")
    )
    return (
        link_counts.join(known_encounters, "encounter_id", "left")
        .groupBy("loinc_code", verdict.alias("verdict"))
        .agg(F.sum("n").alias("n_rows"))
    )


def date_plausibility_audit(tables: Tables, as_of: date = STUDY_END) -> DataFrame:
    """Count each table's dates as missing, incomplete, invalid, future, before_birth or ok."""
    dates = union_by_name(
        tables[table.name].select(
            lit(table.name).alias("table_name"),
            "patient_id",
            col(table.date_column).alias("text"),
        )
        for table in CLINICAL_TABLES
    )
    parsed_date = col("day")
    date_error = (
        when(col("text").isNull(), "missing")
        .when(
            parsed_date.isNull(),
            when(is_partial_date("text"), "incomplete").otherwise("invalid"),
        )
        .when(parsed_date > lit(as_of), "future")
    )
    validated_dates = dates.withColumn("day", try_parse_date("text")).select(
        "table_name", "patient_id", "day", date_error.alias("fault")
    )
    birth_dates = (
        tables["patients"]
        .groupBy("patient_id")
        .agg(F.min(try_parse_date("birth_date")).alias("born"))
    )
    verdict = coalesce(
        "fault", when(parsed_date < col("born"), "before_birth").otherwise("ok")
    )
    return (
        skew_join(validated_dates, birth_dates, ["patient_id"])
        .groupBy("table_name", verdict.alias("verdict"))
        .agg(count("*").alias("n_rows"))
    )


def _cast_to_string(field: StructField) -> Column:
    # Add zero to normalize -0.0 to 0.0. They are equal but would cast to different strings.
    is_double = isinstance(field.dataType, DoubleType)
    return (col(field.name) + 0.0).cast("string") if is_double else col(field.name)


def duplicate_key_conflicts(tables: Tables) -> DataFrame:
    """Return each duplicate key with its row count, distinct version count and conflicting columns."""
    key_cols = ["table_name", "record_id"]
    records = union_by_name(
        tables[table.name].select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("record_id"),
            array(*[_cast_to_string(field) for field in table.schema[1:]]).alias(
                "cells"
            ),
        )
        for table in CLINICAL_TABLES
    ).filter("record_id IS NOT NULL")
    duplicate_keys = materialize(
        records.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )
    versions = (
        join_small_table(records, duplicate_keys, key_cols, "left_semi")
        .groupBy(*key_cols, "cells")
        .count()
    )
    column_diffs = (
        versions.select(
            *key_cols, "count", posexplode("cells").alias("position", "cell")
        )
        .groupBy(*key_cols, "position")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
            (F.min(struct("cell")) != F.max(struct("cell"))).alias("differs"),
        )
    )
    column_names = coalesce(
        *[
            when(col("table_name") == t.name, lit(t.columns[1:]))
            for t in CLINICAL_TABLES
        ]
    )
    diff_positions = sort_array(collect_list(when(col("differs"), col("position"))))
    return column_diffs.groupBy(*key_cols, "n_rows", "n_versions").agg(
        array_join(transform(diff_positions, lambda i: column_names[i]), ",").alias(
            "differing_columns"
        )
    )


def code_label_conflicts(conditions: DataFrame, observations: DataFrame) -> DataFrame:
    """For codes with multiple labels, return each label along with the code's most frequent label."""
    key_cols = ["table_name", "code"]
    code_labels = conditions.selectExpr(
        "'conditions' AS table_name",
        "snomed_code AS code",
        "condition_display AS label",
    ).union(observations.selectExpr("'observations'", "loinc_code", "lab_display"))
    label_counts = materialize(
        code_labels.dropna().groupBy(*key_cols, "label").agg(count("*").alias("n_rows"))
    )
    most_frequent_label = F.min(struct(-col("n_rows"), "label"))["label"]
    ambiguous_codes = (
        label_counts.groupBy(*key_cols)
        .agg(count("*").alias("n_labels"), most_frequent_label.alias("main_label"))
        .filter("n_labels > 1")
        .drop("n_labels")
    )
    return skew_join(label_counts, ambiguous_codes, key_cols, "inner")
