"""Entry points that run the ingest operators on a data directory's `bundle_lines` table."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.ingest import inspection
from wardlight.operators.ingest.flatten import flatten_table
from wardlight.schemas import (
    CONDITIONS,
    ENCOUNTERS,
    OBSERVATIONS,
    PATIENTS,
    apply_schema,
)
from wardlight.sources.tables import read_inputs


def explode_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bundle entry, regardless of resource type."""
    return inspection.explode_resources(*read_inputs(spark, data_dir, "bundle_lines"))


def flatten_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Patient resources into table rows."""
    return flatten_table(*read_inputs(spark, data_dir, "bundle_lines"), PATIENTS)


def flatten_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Condition resources into table rows."""
    return flatten_table(*read_inputs(spark, data_dir, "bundle_lines"), CONDITIONS)


def flatten_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Encounter resources into table rows."""
    return flatten_table(*read_inputs(spark, data_dir, "bundle_lines"), ENCOUNTERS)


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Observation resources into table rows."""
    return flatten_table(*read_inputs(spark, data_dir, "bundle_lines"), OBSERVATIONS)


def resource_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types present in each resource type."""
    return inspection.resource_field_census(
        *read_inputs(spark, data_dir, "bundle_lines")
    )


def trace_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reference with the id extracted from it."""
    return inspection.trace_references(*read_inputs(spark, data_dir, "bundle_lines"))


def trace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw clinical datetime with the date extracted from it."""
    return inspection.trace_dates(*read_inputs(spark, data_dir, "bundle_lines"))


def lab_feed_as_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the lab feed to the observations schema so any lab operator can consume it."""
    return apply_schema(*read_inputs(spark, data_dir, "lab_feed"), OBSERVATIONS)
