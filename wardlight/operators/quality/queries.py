"""Entry points that run the data quality operators on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.quality import audits, checks, profiling, repairs
from wardlight.schemas import TABLE_NAMES
from wardlight.sources.tables import read_clinical, read_inputs, read_tables


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each clinical table."""
    return checks.row_counts(read_tables(spark, data_dir, TABLE_NAMES))


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every Parquet table in the directory, including non-clinical tables."""
    return checks.row_counts(read_tables(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each required column for missing values."""
    return checks.completeness(read_tables(spark, data_dir, TABLE_NAMES))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each child table for rows that reference unknown patients."""
    return checks.referential_integrity(read_tables(spark, data_dir, TABLE_NAMES))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each core lab for values outside its plausible range."""
    return checks.value_ranges(read_tables(spark, data_dir, ["observations"]))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for duplicate primary keys."""
    return checks.duplicate_keys(read_tables(spark, data_dir, TABLE_NAMES))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the referential integrity, value range and duplicate key checks by status."""
    tables = read_tables(spark, data_dir, TABLE_NAMES)
    return checks.quality_summary(
        checks.run_checks(tables, sections=checks.SUMMARY_SECTIONS)
    )


def quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete and orphaned rows in each site's deliveries."""
    return audits.quality_by_site(
        *read_inputs(spark, data_dir, "bundle_lines", "patients")
    )


def encounter_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the encounter references in each lab's results."""
    return audits.encounter_link_audit(
        *read_inputs(spark, data_dir, "observations", "encounters")
    )


def date_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each table for implausible dates."""
    return audits.date_plausibility_audit(read_clinical(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, distinguishing exact duplicates from conflicting records."""
    return audits.duplicate_key_conflicts(read_clinical(spark, data_dir))


def code_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnosis and lab codes that have more than one label."""
    return audits.code_label_conflicts(
        *read_inputs(spark, data_dir, "conditions", "observations")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the clinical tables."""
    return profiling.column_profile(read_clinical(spark, data_dir))


def lab_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each site's incoming lab values and the stored values."""
    return profiling.lab_distribution_drift(
        *read_inputs(spark, data_dir, "lab_feed", "observations")
    )


def orphan_repair_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphaned row with its most likely patient match."""
    return repairs.orphan_repair_proposals(read_clinical(spark, data_dir))


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the check results of the delivered bundles with those of the stored tables."""
    bundle_inputs = read_inputs(spark, data_dir, "bundle_lines")
    return repairs.delivery_quality_gate(read_clinical(spark, data_dir), *bundle_inputs)
