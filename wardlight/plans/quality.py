"""The quality stage: run data quality checks on a directory of flat tables and save the report."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from wardlight.operators.quality.checks import (
    DEFAULT_RULES,
    SECTIONS,
    SECTION_METRICS,
    run_checks,
)
from wardlight.operators.quality.rules import QualityRules
from wardlight.scaling.scratch import new_scratch_path
from wardlight.sources import files
from wardlight.sources.tables import read_tables, write_tables

REPORT_FILE = "quality_report.json"
CHECKS_TABLE = "quality_checks"


def build_report_document(checks: Iterable[Row], generated_at: date) -> dict:
    """Build a report of check results nested by section, then by table and column or by lab."""
    report = {
        "generated_at": generated_at.isoformat(),
        **{section: {} for section in SECTIONS},
    }
    for check in sorted(checks, key=lambda row: (row.table_name, row.subject or "")):
        section = report[check.section]
        if check.section == "row_counts":
            section[check.table_name] = check.n_rows
            continue
        metrics = {
            name: check[column]
            for column, name in SECTION_METRICS[check.section].items()
        }
        if check.section == "completeness":
            section.setdefault(check.table_name, {})[check.subject] = metrics
        elif check.section == "value_ranges":
            section[check.subject] = metrics
        else:
            name = ".".join(filter(None, [check.table_name, check.subject]))
            section[name] = {
                key: value for key, value in metrics.items() if value is not None
            }
    return report


def write_quality_report(
    checks: DataFrame, report_dir: str, generated_at: date | None = None
) -> DataFrame:
    """Overwrite the JSON report and the check results table, and return the table."""
    written_df = write_tables({CHECKS_TABLE: checks}, report_dir)[CHECKS_TABLE]
    # Safe to collect: there is one row per rule, regardless of table size.
    report = build_report_document(written_df.collect(), generated_at or date.today())
    files.write_json(checks.sparkSession, files.join(report_dir, REPORT_FILE), report)
    return written_df


def quality_report(
    spark: SparkSession,
    tables_dir: str,
    report_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Run every check on the tables in a directory, save the report and return one row per check.

    Raises if the directory has no tables. Failed checks and missing tables or columns do not raise.
    """
    checks_df = run_checks(read_tables(spark, tables_dir, rules.table_names), rules)
    return write_quality_report(
        checks_df, report_dir or new_scratch_path(spark, "quality")
    )
