"""Export jobs for bundles, de-identified research extracts, sketches and load test data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardlight.operators.ingest.encode import build_patient_bundles
from wardlight.operators.ingest.inspection import bundle_contents
from wardlight.operators.population.privacy import deidentify
from wardlight.operators.population.sketches import (
    estimate_patient_counts,
    patient_sketches,
)
from wardlight.scaling.scratch import new_scratch_path, scratch_scope
from wardlight.schemas import CHILD_TABLES
from wardlight.sources.bundles import read_bundles, write_bundles
from wardlight.sources.synthetic import generate_synthetic_bundles
from wardlight.sources.tables import (
    read_clinical,
    read_inputs,
    read_table,
    write_tables,
)

SKETCH_TABLE = "patient_sketches"

_CHILD_COUNTS = [f"n_{table.name}" for table in CHILD_TABLES]


@scratch_scope()
def export_patient_bundles(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_resources: int = 1_000,
) -> DataFrame:
    """Export flat tables as NDJSON bundles, overwriting the output, and return counts per patient."""
    bundles_df = build_patient_bundles(read_clinical(spark, tables_dir), max_resources)
    path = write_bundles(bundles_df, output_dir or new_scratch_path(spark, "export"))
    return (
        bundle_contents(read_bundles(spark, path))
        .groupBy("patient_id")
        .agg(
            F.sum("n_patients").alias("n_patient_rows"),
            *[F.sum(count_col).alias(count_col) for count_col in _CHILD_COUNTS],
            count("*").alias("n_bundles"),
            F.max("n_entries").alias("largest_bundle"),
        )
    )


@scratch_scope()
def deidentified_extract(
    spark: SparkSession, tables_dir: str, secret: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four de-identified tables and return the patients with their child row counts."""
    deidentified_tables = deidentify(read_clinical(spark, tables_dir), secret)
    written_tables = write_tables(
        deidentified_tables, output_dir or new_scratch_path(spark, "extract")
    )
    patients_df = written_tables["patients"]
    for table, count_col in zip(CHILD_TABLES, _CHILD_COUNTS):
        counts_df = (
            written_tables[table.name]
            .groupBy("pseudonym")
            .agg(count("*").alias(count_col))
        )
        patients_df = patients_df.join(counts_df, "pseudonym", "left")
    return patients_df.fillna(0, _CHILD_COUNTS)


def approx_patient_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch of tested patients per lab and year, and estimate all totals from the sketches."""
    sketches = {
        SKETCH_TABLE: patient_sketches(*read_inputs(spark, tables_dir, "observations"))
    }
    written_tables = write_tables(
        sketches, output_dir or new_scratch_path(spark, "sketches")
    )
    return estimate_patient_counts(written_tables[SKETCH_TABLE])


def synthesize_bundles(
    spark: SparkSession,
    n_patients: int = 200,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the output with one synthetic NDJSON bundle per patient and summarise each written bundle."""
    bundles_df = generate_synthetic_bundles(spark, n_patients, seed)
    path = write_bundles(bundles_df, output_dir or new_scratch_path(spark, "synthetic"))
    return bundle_contents(read_bundles(spark, path)).select(
        "patient_id", "gender", "birth_date", *_CHILD_COUNTS, "first_date", "last_date"
    )


def synthesize_load_test(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate one synthetic bundle per patient row in `tables_dir` for a production-scale load test."""
    n_patients = read_table(spark, tables_dir, "patients").count()
    return synthesize_bundles(spark, n_patients, seed, output_dir)
