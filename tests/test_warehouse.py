"""Tests for storage and failure recovery in Parquet directories and the warehouse."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_same_rows,
    create_clinical_dfs,
    get_physical_plan,
    collect_tuples,
)
from wardlight.operators.population import queries
from wardlight.operators.quality.queries import table_sizes
from wardlight.plans.findings import report_findings
from wardlight.plans.load import (
    QUARANTINE_PREFIX,
    load_warehouse,
    load_with_declared_keys,
)
from wardlight.schemas import CLINICAL_TABLES, OBSERVATIONS, apply_schema
from wardlight.sources.tables import (
    UnfinishedOutputError,
    read_clinical,
    read_tables,
    write_tables,
)
from wardlight.sources.warehouse import Warehouse, register_views

VIEWS = {
    "v_patient_summary": queries.patient_summary,
    "v_diabetes_cohort": queries.diabetes_cohort,
    "v_a1c_trend": queries.a1c_trend,
}


def create_tables_with_patients(spark, *patient_ids):
    return create_clinical_dfs(
        spark, patients=[{"patient_id": patient_id} for patient_id in patient_ids]
    )


def with_failing_column(df):
    return df.repartition(1).withColumn(
        "status", raise_error("a made-up failure").cast("string")
    )


def test_apply_schema_enforces_column_names_order_and_types(spark):
    schema = "VALUE string, observation_id int, note string"
    df = spark.createDataFrame([("7.5", 1, "x"), ("high", 2, "y")], schema)
    conformed_df = apply_schema(df, OBSERVATIONS)
    assert conformed_df.schema == OBSERVATIONS.schema
    rows = collect_tuples(conformed_df.select("observation_id", "value", "unit"))
    assert rows == [("1", 7.5, None), ("2", None, None)]


def test_tables_round_trip_through_parquet(spark, awkward_dir, tmp_path):
    tables = read_clinical(spark, awkward_dir)
    write_tables(tables, str(tmp_path))
    reloaded_tables = read_tables(spark, str(tmp_path))
    assert reloaded_tables.keys() == tables.keys()
    for name in tables:
        assert_same_rows(reloaded_tables[name], tables[name])


def test_reading_partial_output_raises_until_rewritten(spark, tmp_path):
    tables = create_tables_with_patients(spark, "a")
    with pytest.raises(Exception, match="made-up failure"):
        write_tables(
            tables | {"patients": with_failing_column(tables["patients"])},
            str(tmp_path),
        )
    for read_fn in (read_tables, read_clinical):
        with pytest.raises(UnfinishedOutputError):
            read_fn(spark, str(tmp_path))
    write_tables(tables, str(tmp_path))
    assert read_clinical(spark, str(tmp_path))["patients"].count() == 1


@pytest.mark.parametrize("buckets", [None, 3])
def test_load_preserves_dirty_rows_and_views_match_operators(
    spark, awkward_dir, tmp_path, buckets
):
    warehouse_dir = str(tmp_path / "it's a warehouse")
    first_load_rows = collect_tuples(
        load_warehouse(spark, awkward_dir, warehouse_dir, buckets=buckets)
    )
    assert_same_rows(
        load_warehouse(spark, awkward_dir, warehouse_dir, buckets=buckets),
        first_load_rows,
    )
    warehouse = Warehouse.open(spark, warehouse_dir, database="reopened")
    for name, df in read_clinical(spark, awkward_dir).items():
        assert_same_rows(warehouse.sql(f"SELECT * FROM {name}"), df)
    for name, query in VIEWS.items():
        view_df = spark.sql(f"SELECT * FROM reopened.{name}")
        expected_df = query(spark, awkward_dir)
        assert view_df.dtypes == expected_df.dtypes
        assert_same_rows(view_df, expected_df)
    assert len(warehouse.superseded_folders()) == 4


def test_bucketing_avoids_shuffle_after_append(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(create_tables_with_patients(spark, "a", "b", "c"), buckets=2)
    for _ in range(2):
        warehouse.append(create_tables_with_patients(spark, "a"), "monday")
    counts_df = warehouse.table("patients").groupBy("patient_id").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(counts_df, [("a", 2), ("b", 1), ("c", 1)])


def test_linked_tables_are_read_in_place_and_never_modified(spark, tmp_path):
    source_dir = str(tmp_path / "flat")
    write_tables(create_tables_with_patients(spark, "a"), source_dir)
    Warehouse(spark, str(tmp_path / "warehouse")).link(source_dir)
    warehouse = Warehouse.open(spark, str(tmp_path / "warehouse"))
    assert all(source_dir in path for path in warehouse.table("patients").inputFiles())
    warehouse.append(create_tables_with_patients(spark, "b"), "monday")
    assert warehouse.table("v_patient_summary").count() == 2
    assert read_clinical(spark, source_dir)["patients"].count() == 1


def test_tables_are_discovered_by_file_name(spark, hospital_dir):
    expected_sizes = [
        (file.stem, pq.read_metadata(file).num_rows)
        for file in Path(hospital_dir).glob("*.parquet")
    ]
    assert_same_rows(table_sizes(spark, hospital_dir), expected_sizes)


def test_views_are_queryable_without_warehouse(spark, awkward_dir):
    session = spark.newSession()
    register_views(read_clinical(session, awkward_dir))
    for name, query in VIEWS.items():
        assert_same_rows(
            session.sql(f"SELECT * FROM {name}"), query(spark, awkward_dir)
        )


def test_warehouse_sql_preserves_order_and_ignores_temp_views(spark, tmp_path):
    session = spark.newSession()
    register_views(create_tables_with_patients(session, "temporary"))
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.replace(create_tables_with_patients(session, "a", "c", "b"))
    query = "WITH ids AS (SELECT patient_id FROM patients) SELECT * FROM ids ORDER BY 1 DESC;\n"
    assert collect_tuples(warehouse.sql(query)) == [("c",), ("b",), ("a",)]


def test_failed_load_preserves_previous_release(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(create_tables_with_patients(spark, "old"))
    tables = create_tables_with_patients(spark, "new")
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            tables | {"encounters": with_failing_column(tables["patients"])}
        )
    for instance in (warehouse, Warehouse.open(spark, str(tmp_path), "after_failure")):
        assert collect_tuples(instance.table("patients").select("patient_id")) == [
            ("old",)
        ]


def test_concurrent_writer_cannot_overwrite_committed_release(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    first_writer.replace(create_tables_with_patients(spark, "first"))
    with pytest.raises(Exception, match="already exists"):
        second_writer.replace(create_tables_with_patients(spark, "second"))
    assert (
        Warehouse.open(spark, str(tmp_path)).table("patients").first().patient_id
        == "first"
    )


def test_unrelated_managed_table_is_not_dropped(spark, tmp_path):
    spark.sql("CREATE DATABASE theirs")
    spark.range(2).write.saveAsTable("theirs.patients")
    with pytest.raises(ValueError, match="theirs.patients"):
        Warehouse(spark, str(tmp_path), "theirs").replace(
            create_tables_with_patients(spark)
        )
    assert spark.table("theirs.patients").count() == 2


def test_stages_raise_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        report_findings(spark, str(tmp_path), str(tmp_path / "findings"))
    write_tables(
        {"patients": create_tables_with_patients(spark)["patients"]}, str(tmp_path)
    )
    with pytest.raises(FileNotFoundError, match="conditions"):
        load_warehouse(spark, str(tmp_path))


def test_checked_load_deduplicates_and_quarantines_key_violations(
    spark, awkward_dir, tmp_path
):
    load_with_declared_keys(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse.open(spark, str(tmp_path))
    source_tables = read_clinical(spark, awkward_dir)
    loaded_tables = warehouse.clinical_tables()
    for table in CLINICAL_TABLES:
        accepted_df = loaded_tables[table.name]
        rejected_df = warehouse.table(QUARANTINE_PREFIX + table.name)
        assert_same_rows(
            accepted_df.union(rejected_df.drop("reason")),
            source_tables[table.name].distinct(),
        )
        assert (
            0
            < accepted_df.count()
            == accepted_df.select(table.key).dropna().distinct().count()
        )
        assert (
            accepted_df.select("patient_id")
            .subtract(loaded_tables["patients"].select("patient_id"))
            .isEmpty()
        )
    encounter_ids_df = loaded_tables["observations"].select("encounter_id").dropna()
    assert encounter_ids_df.subtract(
        loaded_tables["encounters"].select("encounter_id")
    ).isEmpty()


def test_observations_are_sorted_by_loinc_code_within_files(
    spark, awkward_dir, tmp_path
):
    load_warehouse(spark, awkward_dir, str(tmp_path))
    (file,) = tmp_path.glob("tables/observations/**/*.parquet")
    codes = pq.read_table(file)["loinc_code"].drop_null().to_pylist()
    assert codes == sorted(codes)


def test_bucketed_load_spreads_hot_key_across_tasks(spark, as_on_a_cluster, tmp_path):
    patients_df = spark.range(300, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS patient_id"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(
        create_tables_with_patients(spark) | {"patients": patients_df}, buckets=2
    )
    hot_key_df = warehouse.table("patients").filter("patient_id = 'hot'")
    assert (
        hot_key_df.count() == 100
        and hot_key_df.select("_metadata.file_path").distinct().count() == 4
    )
