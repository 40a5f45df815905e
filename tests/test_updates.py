"""Tests that incremental jobs are idempotent and independent of batch order."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, dayofmonth

from tests.support import (
    assert_same_rows,
    make_bundle_json,
    create_df,
    make_bundle_line_rows,
    run_sql,
    collect_tuples,
)
from wardlight.plans import updates
from wardlight.plans.summary import COUNTED_IDS, SUMMARY, save_patient_summary
from wardlight.scaling.layout import FILE_ROWS_SETTING
from wardlight.schemas import CLINICAL_TABLES
from wardlight.session import session_settings
from wardlight.sources.tables import read_clinical, read_table, read_tables
from wardlight.sources.warehouse import Warehouse
from wardlight.specification import load_sql

ROWS_PER_FILE = 20


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path):
    """Yield a loaded warehouse with many files per table to simulate large tables."""
    with session_settings(spark, {FILE_ROWS_SETTING: str(ROWS_PER_FILE)}):
        loaded_warehouse = Warehouse(spark, str(tmp_path))
        loaded_warehouse.replace(read_clinical(spark, awkward_dir))
        yield loaded_warehouse


def get_rows_written(warehouse_dir, release):
    """Return the number of rows a release wrote to each table."""
    row_counts = {}
    for file in Path(warehouse_dir).glob(
        f"tables/*/*/release-{release:08d}-*/**/*.parquet"
    ):
        table_name = file.relative_to(warehouse_dir).parts[1]
        row_counts[table_name] = (
            row_counts.get(table_name, 0) + pq.read_metadata(file).num_rows
        )
    return row_counts


def create_update_df(spark, line_id, **resource):
    return create_df(
        spark,
        "bundle_lines",
        make_bundle_line_rows(make_bundle_json(resource), first=line_id),
    )


def find_single_row_observation_id(warehouse):
    """Return an observation ID that appears in exactly one stored row."""
    return (
        warehouse.table("observations")
        .groupBy("observation_id")
        .count()
        .filter("count = 1")
        .first()[0]
    )


def compute_expected_upsert(data_dir, table):
    order_by = "ORDER BY received_at, line_id, entry_index"
    incoming_rows = collect_tuples(
        run_sql(data_dir, f"FROM ({load_sql(f'delivered_{table.name}')}) {order_by}")
    )
    latest_by_key = {
        row[0]: row[: len(table.columns)] for row in incoming_rows if row[0] is not None
    }
    existing_rows = collect_tuples(run_sql(data_dir, f"FROM {table.name}"))
    return [row for row in existing_rows if row[0] not in latest_by_key] + list(
        latest_by_key.values()
    )


def test_merge_is_restartable_and_idempotent(spark, awkward_dir, warehouse):
    def fail_on_observations(table_name):
        if table_name == "observations":
            raise InterruptedError

    lines_df = read_table(spark, awkward_dir, "bundle_lines")
    with pytest.raises(InterruptedError):
        updates.merge_bundles(warehouse, lines_df, fail_on_observations)
    warehouse = Warehouse.open(spark, warehouse.folder)
    for expected_outcomes in ({"inserted", "replaced"}, {"replaced"}):
        merge_log_df = updates.merge_bundles(warehouse, lines_df)
        assert {row.outcome for row in merge_log_df.collect()} == expected_outcomes
        for table in CLINICAL_TABLES:
            assert_same_rows(
                warehouse.table(table.name), compute_expected_upsert(awkward_dir, table)
            )


def test_merge_quarantines_malformed_lines_and_resources_without_id(
    spark, awkward_dir, warehouse
):
    rejects_dir = warehouse.rejects_folder()
    updates.merge_bundles(warehouse, read_table(spark, awkward_dir, "bundle_lines"))
    rejects = read_tables(spark, rejects_dir)
    malformed_sql = f"""SELECT line_id, payload
        FROM bundle_lines JOIN ({load_sql("validate_bundle_lines")}) USING (line_id)
        WHERE verdict = 'malformed'"""
    missing_id_sql = f"FROM ({load_sql('delivered_records')}) WHERE record_id IS NULL"
    assert_same_rows(
        rejects["malformed_lines"].select("line_id", "payload"),
        run_sql(awkward_dir, malformed_sql),
    )
    assert_same_rows(
        rejects["resources_without_id"].select("line_id", "entry_index"),
        run_sql(awkward_dir, f"SELECT line_id, entry_index {missing_id_sql}"),
    )


def test_apply_lab_messages_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, warehouse
):
    feed_df = read_table(spark, awkward_dir, "lab_feed")
    is_recent = dayofmonth("issued_at") > 2
    has_odd_id = col("message_id") % 2 == 1
    for batch_filter in (
        is_recent & has_odd_id,
        ~is_recent,
        is_recent & ~has_odd_id,
        ~is_recent,
    ):
        result_df = updates.apply_lab_messages(warehouse, feed_df.filter(batch_filter))
    assert_same_rows(result_df, run_sql(awkward_dir, load_sql("apply_lab_feed")))


def test_lab_messages_without_observation_id_are_quarantined(
    spark, awkward_dir, warehouse
):
    feed_df = read_table(spark, awkward_dir, "lab_feed")
    rejects_dir = warehouse.rejects_folder()
    updates.apply_lab_messages(warehouse, feed_df)
    assert_same_rows(
        read_tables(spark, rejects_dir)["messages_without_id"],
        feed_df.filter("observation_id IS NULL"),
    )


def test_summary_updates_incrementally_and_ignores_replayed_batch(
    spark, awkward_dir, warehouse
):
    lines_df = read_table(spark, awkward_dir, "bundle_lines")
    save_patient_summary(warehouse)
    updates.append_bundles(warehouse, lines_df.filter("line_id < 10"), "first")
    updates.append_bundles(warehouse, lines_df.filter("line_id >= 10"), "second")
    n_observations = warehouse.table("observations").count()
    summary_df = updates.append_bundles(
        warehouse, lines_df.filter("line_id >= 10"), "second"
    )
    expected = run_sql(awkward_dir, load_sql("refresh_patient_summary")).drop_columns(
        "outcome"
    )
    assert_same_rows(summary_df.filter("outcome = 'same'").drop("outcome"), expected)
    assert warehouse.table("observations").count() == n_observations


def test_summary_stays_consistent_when_another_job_updates_tables(
    spark, awkward_dir, warehouse
):
    lines_df = read_table(spark, awkward_dir, "bundle_lines").filter("line_id < 3")
    updates.append_bundles(warehouse, lines_df, "first")
    n_observations = updates.apply_lab_messages(
        warehouse, read_table(spark, awkward_dir, "lab_feed")
    ).count()
    summary_df = updates.append_bundles(warehouse, lines_df, "first")
    assert warehouse.table("observations").count() == n_observations
    expected_df = warehouse.table("v_patient_summary").filter("patient_id IS NOT NULL")
    assert_same_rows(
        summary_df.drop("outcome"), expected_df.select(*summary_df.columns[:-1])
    )


def test_single_row_merge_rewrites_only_affected_file(spark, warehouse, tmp_path):
    observation_id = find_single_row_observation_id(warehouse)
    n_observations = warehouse.table("observations").count()
    updates.merge_bundles(
        warehouse,
        create_update_df(
            spark, 1, resourceType="Observation", id=observation_id, status="new"
        ),
    )
    rows_written = get_rows_written(tmp_path, warehouse.release)
    assert rows_written.pop("observations") <= ROWS_PER_FILE < n_observations
    assert rows_written == {updates.MERGE_LOG: 1, updates.MERGED_VERSIONS: 1}
    assert not warehouse.superseded_folders()
    (superseded_file,) = warehouse.superseded_files()
    Path(superseded_file.removeprefix("file:")).write_text(
        "Corrupted on purpose: no reader may open this file."
    )
    merged_df = Warehouse.open(spark, warehouse.folder, "after_one_row").table(
        "observations"
    )
    assert (
        merged_df.count() == n_observations
        and merged_df.filter("status = 'new'").count() == 1
    )


def test_retraction_rewrites_one_file_and_replay_writes_no_rows(
    spark, warehouse, tmp_path
):
    message = {
        "message_id": 1,
        "observation_id": find_single_row_observation_id(warehouse),
        "status": "entered-in-error",
    }
    updates.apply_lab_messages(warehouse, create_df(spark, "lab_feed", [message]))
    assert get_rows_written(tmp_path, warehouse.release)["observations"] < ROWS_PER_FILE
    updates.apply_lab_messages(warehouse, create_df(spark, "lab_feed", [message]))
    assert get_rows_written(tmp_path, warehouse.release) == {}


def test_stale_update_does_not_overwrite_newer_record(spark, warehouse):
    for line_id, expected_outcome, expected_gender in [
        (20, "inserted", "20"),
        (10, "outdated", "20"),
        (30, "replaced", "30"),
    ]:
        lines_df = create_update_df(
            spark, line_id, resourceType="Patient", id="late", gender=str(line_id)
        )
        assert (
            updates.merge_bundles(warehouse, lines_df).first().outcome
            == expected_outcome
        )
        assert collect_tuples(
            warehouse.table("patients").filter("patient_id = 'late'").select("gender")
        ) == [(expected_gender,)]


def test_append_is_atomic_and_touches_only_affected_summary_key_ranges(
    spark, warehouse, tmp_path
):
    def fail_on_summary(table_name):
        if table_name == SUMMARY:
            raise InterruptedError

    existing_row = save_patient_summary(warehouse).first()
    n_observations = warehouse.table("observations").count()
    lines_df = create_update_df(
        spark,
        1,
        resourceType="Observation",
        id="new",
        subject={"reference": existing_row.patient_id},
    )
    with pytest.raises(InterruptedError):
        updates.append_bundles(warehouse, lines_df, "monday", fail_on_summary)
    assert (
        Warehouse.open(spark, warehouse.folder, "after_stop")
        .table("observations")
        .count()
        == n_observations
    )

    changed_df = updates.append_bundles(warehouse, lines_df, "monday").filter(
        "outcome != 'same'"
    )
    assert_same_rows(
        changed_df, [(*existing_row[:3], existing_row.lab_count + 1, "changed")]
    )
    assert warehouse.table("observations").count() == n_observations + 1
    rows_written = get_rows_written(tmp_path, warehouse.release)
    assert (
        rows_written.keys() == {"observations", COUNTED_IDS, SUMMARY}
        and max(rows_written.values()) <= ROWS_PER_FILE
    )
    counted_ids_df = warehouse.table(COUNTED_IDS)
    lookup_df = warehouse.find(
        COUNTED_IDS, spark.sql("SELECT 'a' patient_id, 'b' table_name, 'c' record_id")
    )
    assert len(lookup_df.inputFiles()) <= 3 < len(counted_ids_df.inputFiles()) / 5
