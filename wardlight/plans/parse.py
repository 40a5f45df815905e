"""The parse stage: convert bundle files into four flat Parquet tables and a quarantine table.

Decoding is the expensive step, so its result is materialized once and reused for every output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardlight.operators.ingest.flatten import (
    MALFORMED_LINES,
    split_into_tables,
    flatten_with_rejects,
    malformed_lines,
)
from wardlight.operators.ingest.history import demographic_history
from wardlight.operators.ingest.inspection import QUARANTINED_VERDICTS, judge_lines
from wardlight.scaling.scratch import materialize, new_scratch_path, scratch_scope
from wardlight.sources.bundles import read_bundle_documents, read_bundles
from wardlight.sources.tables import read_inputs, write_tables

UNREADABLE_FILES = "unreadable_files"


class MalformedBundleError(ValueError):
    """Raised in strict mode when a bundle is not a single JSON object."""


@scratch_scope()
def parse_bundle_files(
    spark: SparkSession, source: str, tables_dir: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the flat tables in `tables_dir` from an NDJSON file, directory or glob pattern.

    Blank lines are skipped. Malformed lines go to the `malformed_lines` table; with `strict`, they
    fail the job before any output is written. Returns the written tables.
    """
    records_df = materialize(
        flatten_with_rejects(read_bundles(spark, source)), partition_by="table_name"
    )
    malformed_df = malformed_lines(records_df, "source_file")
    if strict and (bad_row := malformed_df.select("source_file").first()):
        raise MalformedBundleError(
            f"A line of {bad_row.source_file} is not one JSON object."
        )
    return write_tables(
        {**split_into_tables(records_df), MALFORMED_LINES: malformed_df}, tables_dir
    )


@scratch_scope()
def parse_exported_files(
    spark: SparkSession, source: str, tables_dir: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the flat tables in `tables_dir` from files that each contain a single bundle.

    `fullUrl` references are resolved within each file. Files that are empty or not a single JSON
    object are listed in the `unreadable_files` table; with `strict`, they fail the job before
    any output is written. Returns the written tables.
    """
    documents_df = read_bundle_documents(spark, source)
    records_df = materialize(
        flatten_with_rejects(documents_df, whole_files=True), partition_by="table_name"
    )
    unreadable_df = malformed_lines(records_df, "source_file").select("source_file")
    if strict and (bad_row := unreadable_df.first()):
        raise MalformedBundleError(f"{bad_row.source_file} is not one JSON object.")
    return write_tables(
        {**split_into_tables(records_df), UNREADABLE_FILES: unreadable_df}, tables_dir
    )


@scratch_scope()
def validate_bundle_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every row of `bundle_lines` before ingestion, then write and return the results.

    Lines that need manual review are copied unchanged to the `quarantined_lines` table.
    """
    is_quarantined = col("verdict").isin(*QUARANTINED_VERDICTS)
    validated_df = judge_lines(*read_inputs(spark, data_dir, "bundle_lines"))
    lines_df = materialize(
        validated_df.withColumn("payload", when(is_quarantined, col("payload")))
    )
    outputs = {
        "verdicts": lines_df.select("line_id", "verdict", "n_entries", "n_supported"),
        "quarantined_lines": lines_df.filter(is_quarantined).drop(
            "n_entries", "n_supported"
        ),
    }
    return write_tables(outputs, output_dir or new_scratch_path(spark, "validation"))[
        "verdicts"
    ]


@scratch_scope()
def patient_demographic_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the versioned demographics of the patients in `bundle_lines`."""
    history_df = demographic_history(*read_inputs(spark, data_dir, "bundle_lines"))
    table_name = "patient_demographic_history"
    return write_tables(
        {table_name: history_df}, output_dir or new_scratch_path(spark, "history")
    )[table_name]
