"""The load stage: fully refresh the warehouse from a directory of flat tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from wardlight.functions.frames import alias_columns, union_by_name
from wardlight.functions.numbers import nan_to_null
from wardlight.operators.ingest.flatten import build_record_index
from wardlight.operators.quality.checks import run_checks
from wardlight.operators.quality.constraints import enforce_keys
from wardlight.plans.quality import REPORT_FILE, write_quality_report
from wardlight.plans.updates import DERIVED_TABLES
from wardlight.scaling.scratch import new_scratch_path, scratch_scope
from wardlight.schemas import CLINICAL_TABLES, TABLE_NAMES, apply_schema
from wardlight.sources import files
from wardlight.sources.tables import read_clinical, read_tables, write_tables
from wardlight.sources.warehouse import VIEW_NAMES, ProgressCallback, Warehouse

QUARANTINE_PREFIX = "quarantined_"
COHORT_OVERVIEW = (
    "SELECT * FROM v_patient_summary JOIN v_diabetes_cohort USING (patient_id)"
)


def get_warehouse_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct patients in each clinical table and view, queried by catalog name."""
    object_types = dict.fromkeys(TABLE_NAMES, "table") | dict.fromkeys(
        VIEW_NAMES, "view"
    )
    count_queries = [
        f"SELECT '{name}' AS object_name, '{object_type}' AS object_type, count(*) AS row_count,"
        f" count(DISTINCT patient_id) AS patient_count FROM {warehouse.database}.{name}"
        for name, object_type in object_types.items()
    ]
    return warehouse.spark.sql(" UNION ALL ".join(count_queries))


def conform_tables(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite flat tables from any source with the declared schemas and return an index of the written rows."""
    source_tables = read_tables(spark, tables_dir, TABLE_NAMES)
    if missing_tables := [name for name in TABLE_NAMES if name not in source_tables]:
        raise FileNotFoundError(f"No {missing_tables} in {tables_dir}")
    conformed_tables = {
        table.name: apply_schema(source_tables[table.name], table)
        for table in CLINICAL_TABLES
    }
    return build_record_index(
        write_tables(conformed_tables, output_dir or new_scratch_path(spark, "tables"))
    )


def query_tables(
    spark: SparkSession, tables_dir: str, query: str = COHORT_OVERVIEW
) -> DataFrame:
    """Run a SQL query on a warehouse, or on a directory's flat tables and their views without copying data."""
    if Warehouse(spark, tables_dir).table_names:
        return Warehouse.open(spark, tables_dir).sql(query)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.link(tables_dir)
    return warehouse.sql(query)


def load_warehouse(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
    progress: ProgressCallback | None = None,
) -> DataFrame:
    """Replace the four tables, recreate the three views and return their row and patient counts.

    Key constraints are not enforced: duplicate, orphaned and null-keyed rows are all loaded.
    """
    tables = read_tables(spark, tables_dir, TABLE_NAMES)
    warehouse = Warehouse(
        spark, warehouse_dir or new_scratch_path(spark, "warehouse"), database
    )
    warehouse.replace(tables, buckets, progress)
    return get_warehouse_counts(warehouse)


def load_every_table(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str,
    report_dir: str,
    database: str | None = None,
) -> DataFrame:
    """Count and load every Parquet table in a directory, including non-clinical ones such as code lists.

    Other warehouse tables are preserved, except those derived from the replaced clinical rows. Returns
    one row per loaded column, with its missing count and the table's loaded and reported row counts.
    """
    tables = read_tables(spark, tables_dir)
    write_quality_report(run_checks(tables), report_dir)
    row_counts = files.read_json(spark, files.join(report_dir, REPORT_FILE))[
        "row_counts"
    ]
    warehouse = Warehouse(spark, warehouse_dir, database)
    if tables.keys() >= set(TABLE_NAMES):
        warehouse.replace(tables, keep=set(warehouse.table_names) - set(DERIVED_TABLES))
    else:
        warehouse.update(
            tables, outdated=DERIVED_TABLES if tables.keys() & set(TABLE_NAMES) else ()
        )
    return union_by_name(
        _count_non_nulls(name, warehouse.table(name)).withColumn(
            "reported_rows", lit(row_counts[name]).cast("long")
        )
        for name in tables
    )


def _count_non_nulls(table_name: str, df: DataFrame) -> DataFrame:
    value_cols = [
        nan_to_null(f"`{column}`") if dtype in ("double", "float") else f"`{column}`"
        for column, dtype in df.dtypes
    ]
    counts_df = df.agg(
        *alias_columns(row_count=count("*"), filled=array(*map(count, value_cols)))
    )
    return counts_df.select("row_count", posexplode("filled")).select(
        lit(table_name).alias("table_name"),
        lit(df.columns)[col("pos")].alias("column_name"),
        expr("pos + 1 AS column_no"),
        "row_count",
        expr("row_count - col AS n_missing"),
    )


@scratch_scope()
def load_with_declared_keys(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load only the rows that satisfy the key constraints and return the IDs of rejected rows.

    Rejected rows are stored in full, with a rejection reason, in the warehouse's `quarantined_*` tables.
    """
    validated_tables = enforce_keys(read_clinical(spark, tables_dir))
    accepted_tables = {
        name: df.filter("reason IS NULL") for name, df in validated_tables.items()
    }
    rejected_tables = {
        QUARANTINE_PREFIX + name: df.filter("reason IS NOT NULL")
        for name, df in validated_tables.items()
    }
    warehouse = Warehouse(
        spark, warehouse_dir or new_scratch_path(spark, "warehouse"), database
    )
    warehouse.replace(accepted_tables | rejected_tables)
    quarantine_tables = {
        name: warehouse.table(QUARANTINE_PREFIX + name) for name in TABLE_NAMES
    }
    return build_record_index(quarantine_tables, "reason").drop("record_date")
