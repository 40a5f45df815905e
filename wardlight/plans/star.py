"""Publish the clinical tables as a star schema: three fact tables, a patient dimension and a code dimension.

Each publication is a single release of a separate warehouse, so dashboards never see partial results.
Dimension members keep their surrogate keys even after their source rows are deleted. Key 0 represents null
or unknown. Fact tables are updated incrementally as long as their source table is only appended to.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlight.functions.dates import try_parse_date
from wardlight.functions.frames import create_literal_df, union_by_name
from wardlight.operators.ingest.flatten import split_into_tables, flatten_records
from wardlight.operators.population.cohorts import get_demographics
from wardlight.plans.summary import SUMMARY_TABLES
from wardlight.plans.updates import get_or_create_warehouse
from wardlight.scaling.concurrency import parallel_map, run_concurrently
from wardlight.scaling.ordering import RunningTotal, ordered_window
from wardlight.scaling.scratch import materialize, new_scratch_path, scratch_scope
from wardlight.scaling.screening import sparse_join
from wardlight.scaling.skew import skew_join, join_small_table
from wardlight.schemas import CHILD_TABLES, Table, Tables
from wardlight.sources.bundles import compute_fingerprint
from wardlight.sources.tables import read_inputs, table_path
from wardlight.sources.warehouse import FILE_COLUMN, TablePatch, Warehouse

PATIENT_DIMENSION = "dim_patient"
CODE_DIMENSION = "dim_code"
CODE_COLUMNS = {
    "conditions": "snomed_code",
    "encounters": "encounter_class",
    "observations": "loinc_code",
}


@dataclass(frozen=True)
class TableIncrement:
    """A table's rows as of the last publication, and the rows appended since."""

    published: DataFrame
    appended: DataFrame


def _upsert_dimension(
    star: Warehouse,
    name: str,
    surrogate_key: str,
    members: DataFrame,
    natural_key: Sequence[str],
) -> DataFrame:
    """Return all current and former members, reusing existing surrogate keys and assigning the next ones to new members."""
    natural_key = list(natural_key)
    unknown_member = union_by_name(
        [
            create_literal_df(star.spark, [(0,)], f"{surrogate_key}: bigint"),
            members.limit(0),
        ]
    )
    existing = star.table(name) if name in star.table_names else unknown_member
    members = materialize(
        members.join(existing.select(*natural_key, surrogate_key), natural_key, "left")
    )
    new_members = ordered_window(
        members.filter(col(surrogate_key).isNull()),
        [surrogate_key],
        natural_key,
        {"number": RunningTotal()},
    )
    inserts = new_members.withColumn(
        surrogate_key, col("number") + existing.agg(F.max(surrogate_key)).scalar()
    ).drop("number")
    return materialize(
        union_by_name(
            [
                members.dropna(subset=surrogate_key),
                inserts,
                existing.join(members, natural_key, "left_anti"),
            ]
        )
    )


def _join_patient_dimension(
    facts: DataFrame, patients: DataFrame, join_key: str
) -> DataFrame:
    """Join facts to patients with a shuffle hash join, which avoids sorting the facts or broadcasting a growing dimension."""
    return skew_join(facts, patients.hint("shuffle_hash"), [join_key])


def _get_rows_to_rekey(
    star: Warehouse, published: DataFrame, patients: DataFrame
) -> DataFrame | None:
    """Return all rows published with patient key 0 if any now matches a patient, otherwise None."""
    patient_ids = published.select("patient_id").dropna().distinct()
    unmatched_ids = materialize(
        patient_ids.join(
            star.table(PATIENT_DIMENSION).hint("shuffle_hash"),
            "patient_id",
            "left_anti",
        )
    )
    if sparse_join(patients, unmatched_ids, ["patient_id"], "left_semi").isEmpty():
        return None
    null_patient_rows = published.filter("patient_id IS NULL")
    return union_by_name(
        [
            null_patient_rows,
            sparse_join(published, unmatched_ids, ["patient_id"], "left_semi"),
        ]
    )


@scratch_scope()
def publish_star(
    tables: Tables,
    star: Warehouse,
    grown: Mapping[str, TableIncrement] | None = None,
    origin: str | None = None,
) -> None:
    """Publish both dimensions and, for each child table, a `fact_<name>` table at the same grain.

    Facts for tables in `grown` are loaded incrementally; the rest are rebuilt. `origin` identifies the publication.
    """
    codes = union_by_name(
        tables[name].select(lit(name).alias("table_name"), col(column).alias("code"))
        for name, column in CODE_COLUMNS.items()
    )
    patients, codes = run_concurrently(
        star.spark,
        lambda: _upsert_dimension(
            star,
            PATIENT_DIMENSION,
            "patient_key",
            get_demographics(tables["patients"]),
            ["patient_id"],
        ),
        lambda: _upsert_dimension(
            star,
            CODE_DIMENSION,
            "code_key",
            codes.dropna().distinct(),
            ["table_name", "code"],
        ),
    )

    def build_facts(table: Table, df: DataFrame) -> DataFrame:
        code_column = CODE_COLUMNS[table.name]
        table_codes = codes.filter(col("table_name") == table.name).select(
            col("code").alias(code_column), "code_key"
        )
        df = _join_patient_dimension(
            df, patients.select("patient_id", "patient_key"), "patient_id"
        )
        df = join_small_table(df, table_codes, [code_column]).fillna(
            0, ["patient_key", "code_key"]
        )
        return df.drop("patient_id", code_column).withColumn(
            "event_day", try_parse_date(table.date_column)
        )

    def build_fact_update(table: Table) -> DataFrame | TablePatch:
        increment = (grown or {}).get(table.name)
        if increment is None:
            return build_facts(table, tables[table.name])
        rows_to_rekey = _get_rows_to_rekey(star, increment.published, patients)
        if rows_to_rekey is None:
            return TablePatch(materialize(build_facts(table, increment.appended)))
        unmatched_facts = star.find(
            f"fact_{table.name}",
            create_literal_df(star.spark, [(0,)], "patient_key: bigint"),
        )
        removed = materialize(
            unmatched_facts.select("patient_key", FILE_COLUMN).distinct()
        )
        return TablePatch(
            build_facts(table, union_by_name([increment.appended, rows_to_rekey])),
            removed,
        )

    fact_tables = {
        f"fact_{table.name}": update
        for table, update in parallel_map(
            star.spark, build_fact_update, CHILD_TABLES
        ).items()
    }
    star.update(
        {PATIENT_DIMENSION: patients, CODE_DIMENSION: codes, **fact_tables},
        delivery=origin,
    )


def publish_release(warehouse: Warehouse, star: Warehouse) -> None:
    """Publish the current release, incrementally if the last publication came from the same warehouse."""

    def get_origin_id(publication: int, release: int) -> str:
        return f"{publication}-{warehouse.digest(release)}"

    releases = range(warehouse.release if star.release else 0, 0, -1)
    last_published = next(
        (
            release
            for release in releases
            if star.has_delivery(get_origin_id(star.release, release))
        ),
        None,
    )
    increments = {
        name: TableIncrement(
            warehouse.table_at(name, last_published),
            warehouse.table_at(name, warehouse.release, unlike=last_published),
        )
        for name in CODE_COLUMNS
        if last_published and warehouse.only_grew(name, last_published)
    }
    publish_star(
        warehouse.clinical_tables(),
        star,
        increments,
        get_origin_id(star.release + 1, warehouse.release),
    )


def publish_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    database: str | None = None,
) -> None:
    """Publish a warehouse as a star schema in `output_dir`, preserving existing surrogate keys."""
    publish_release(
        Warehouse.open(spark, warehouse_dir), Warehouse(spark, output_dir, database)
    )


def publish_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish before and after appending `bundle_lines` from `data_dir`, and return the final facts.

    Each fact is joined to its dimensions and to the surrogate key its patient had before the delivery.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse_dir)
    star = Warehouse(spark, output_dir or new_scratch_path(spark, "star"))
    publish_release(warehouse, star)
    initial_dimension = star.table_at(PATIENT_DIMENSION, star.release)
    initial_keys = initial_dimension.selectExpr(
        "patient_id", "patient_key AS first_patient_key"
    )
    with scratch_scope():
        (lines,) = read_inputs(spark, data_dir, "bundle_lines")
        records = materialize(
            flatten_records(lines.select("payload")), partition_by="table_name"
        )
        delivery = compute_fingerprint(spark, table_path(data_dir, "bundle_lines"))
        warehouse.append(split_into_tables(records), delivery, outdated=SUMMARY_TABLES)
    publish_release(warehouse, star)

    facts = union_by_name(
        star.table(f"fact_{table.name}").selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS record_id",
            "patient_key",
            "code_key",
            "event_day",
        )
        for table in CHILD_TABLES
    )
    patients = (
        star.table(PATIENT_DIMENSION)
        .select("patient_key", "patient_id")
        .join(initial_keys, "patient_id", "left")
    )
    codes = star.table(CODE_DIMENSION).select("code_key", "code")
    return join_small_table(
        _join_patient_dimension(facts, patients, "patient_key"), codes, ["code_key"]
    ).select(
        "table_name",
        "record_id",
        "patient_key",
        "code_key",
        "patient_id",
        "code",
        "event_day",
        "first_patient_key",
    )
