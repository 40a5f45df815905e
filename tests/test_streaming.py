"""Tests for streaming jobs on hand-written feeds, including restarts and replayed batches."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    BASE_TIMESTAMP,
    create_arrow_table,
    assert_same_rows,
    make_bundle_json,
    create_df,
    create_df_from_tuples,
    make_bundle_line_rows,
)
from wardlight.scaling.layout import FILE_ROWS_SETTING
from wardlight.session import session_settings
from wardlight.streaming.bundles import BundleIngest, ConditionPrevalence
from wardlight.streaming.job import read_stream
from wardlight.streaming.labs import (
    CurrentLabResults,
    QualityMonitor,
    RangeAlerts,
    ResultTurnaround,
)
from wardlight.streaming.sinks import AppendTable, UpsertTable


class StreamFeeder:
    """Feeds a streaming job one file at a time, restarting the job for each file."""

    def __init__(self, spark, base_dir, table, job, *static_dfs):
        self.spark = spark
        self.table = table
        self.inbox = base_dir / "inbox"
        self.new_job = lambda: job(spark, base_dir / "job", *static_dfs)
        self.inbox.mkdir()

    def deliver(self, rows, crash=False):
        """Write the rows to a new input file, process it and return the job's result.

        With `crash`, the first attempt fails after storing the batch but before committing it.
        """
        number = len(list(self.inbox.iterdir()))
        pq.write_table(
            create_arrow_table(self.table, rows), self.inbox / f"{number}.parquet"
        )
        stream_df = read_stream(self.spark, self.inbox, self.table, files_per_batch=1)
        if crash:
            failing_job = self.new_job()
            original_store = failing_job.store

            def store_and_fail(batch, batch_id):
                original_store(batch, batch_id)
                raise InterruptedError("a made-up failure")

            failing_job.store = store_and_fail
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                failing_job.catch_up(stream_df)
        return self.new_job().catch_up(stream_df)


def timestamp_at_hour(hours):
    return BASE_TIMESTAMP + timedelta(hours=hours)


def message(number, result="r", hours=0, **overrides):
    return {
        "message_id": number,
        "source_site": "north",
        "issued_at": timestamp_at_hour(hours),
        "received_at": timestamp_at_hour(hours),
        "observation_id": result,
        "patient_id": "a",
        "loinc_code": "K",
        "value": 4.0,
        "unit": "mmol/L",
        "effective_date": "2025-01-01",
        "status": "final",
        **overrides,
    }


def make_condition_resource(patient_id, display):
    return {
        "resourceType": "Condition",
        "id": "c",
        "subject": {"reference": patient_id and f"Patient/{patient_id}"},
        "code": {"coding": [{"display": display}]},
    }


def test_bundles_are_ingested_exactly_once(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "bundle_lines", BundleIngest)
    gout_bundle = make_bundle_json(make_condition_resource("a", "Gout"))
    # The second line is intentionally truncated.
    assert_same_rows(
        feeder.deliver(make_bundle_line_rows(gout_bundle, gout_bundle[:20])),
        [("conditions", 0, "c", "a")],
    )
    result_df = feeder.deliver(
        make_bundle_line_rows(gout_bundle, None, first=2), crash=True
    )
    assert_same_rows(
        result_df, [("conditions", 0, "c", "a"), ("conditions", 2, "c", "a")]
    )
    malformed_df = feeder.new_job().tables["malformed_lines"].read()
    assert_same_rows(malformed_df.select("line_id", "payload"), [(1, gout_bundle[:20])])


def test_prevalence_counts_distinct_patients_and_tracks_first_and_last_seen(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, "bundle_lines", ConditionPrevalence)
    conditions = [("a", "Gout"), ("a", "Acne"), (None, "Flu"), ("a", None)]
    first_bundle = make_bundle_json(
        *[make_condition_resource(*condition) for condition in conditions]
    )
    assert feeder.deliver(make_bundle_line_rows(first_bundle, first=60)).count() == 2
    late_rows = make_bundle_line_rows(
        make_bundle_json(make_condition_resource("b", "Gout"))
    )
    duplicate_rows = make_bundle_line_rows(
        make_bundle_json(make_condition_resource("a", "Gout")), first=600_000
    )
    result_df = feeder.deliver(late_rows + duplicate_rows, crash=True)
    assert_same_rows(
        result_df,
        [
            ("Gout", 2, timestamp_at_hour(0), timestamp_at_hour(10_000)),
            ("Acne", 1, timestamp_at_hour(1), timestamp_at_hour(1)),
        ],
    )


def test_quality_monitor_counts_late_messages_by_issue_date_and_ignores_replays(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, "lab_feed", QualityMonitor)
    feeder.deliver(
        [message(1, received_at=timestamp_at_hour(24)), message(2, hours=2400)]
    )
    late_message = message(
        3, hours=23, received_at=timestamp_at_hour(2401), value=float("nan")
    )
    assert_same_rows(
        feeder.deliver(
            [message(1, received_at=timestamp_at_hour(24)), late_message], crash=True
        ),
        [
            ("north", date(2025, 1, 1), 2, 1, 1, "FAIL"),
            ("north", date(2025, 4, 11), 1, 0, 0, "PASS"),
        ],
    )


def test_alert_is_raised_once_and_retained_after_correction(spark, tmp_path):
    limits = [("K", "mmol/L", "Potassium", 2.5, 6.5)]
    catalog_df = create_df_from_tuples(
        spark, "lab_catalog", "loinc_code unit lab_name low_limit high_limit", limits
    )
    conditions_df = create_df_from_tuples(
        spark, "conditions", "patient_id condition_display", [("a", "Diabetes")] * 2
    )
    feeder = StreamFeeder(
        spark, tmp_path, "lab_feed", RangeAlerts, catalog_df, conditions_df
    )
    non_alerting_messages = [
        message(2, value=6.5),
        message(3, value=float("nan")),
        message(4, value=9.0, status="entered-in-error"),
    ]
    assert feeder.deliver([message(1, value=9.0), *non_alerting_messages]).count() == 1
    second_batch = [
        message(1, value=9.0),
        message(5, hours=1),
        message(6, value=1.0, status=None, patient_id=None),
    ]
    assert_same_rows(
        feeder.deliver(second_batch, crash=True),
        [
            (1, "r", "a", "Potassium", 9.0, "high", 1),
            (6, "r", None, "Potassium", 1.0, "low", 0),
        ],
    )


def test_current_results_reflect_retractions_reinstatements_and_patient_changes(
    spark, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, "lab_feed", CurrentLabResults)

    def deliver_and_collect(*messages, crash=False):
        return {
            row.patient_id: row.observation_id
            for row in feeder.deliver(list(messages), crash).collect()
        }

    newer_fields = {"result": "new", "effective_date": "2025-01-02"}
    assert deliver_and_collect(
        message(1, "old", hours=9), message(2, **newer_fields)
    ) == {"a": "new"}
    assert deliver_and_collect(
        message(3, hours=2, status="entered-in-error", **newer_fields), crash=True
    ) == {"a": "old"}
    assert deliver_and_collect(message(4, hours=1, **newer_fields)) == {"a": "old"}
    assert deliver_and_collect(message(5, hours=2, **newer_fields)) == {"a": "new"}
    assert deliver_and_collect(
        message(6, hours=3, patient_id="b", **newer_fields), crash=True
    ) == {"a": "old", "b": "new"}
    assert deliver_and_collect(message(7, "old", hours=9, patient_id=None)) == {
        "b": "new"
    }


def test_turnaround_pairs_out_of_order_messages(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "lab_feed", ResultTurnaround)
    first_batch = [
        message(1, hours=1),
        message(2, hours=30),
        message(3, "waiting", status="preliminary"),
    ]
    open_row = ("waiting", timestamp_at_hour(0), None, None, "open")
    assert_same_rows(feeder.deliver(first_batch), [open_row])
    intermediate_df = feeder.deliver(
        [message(4, hours=5, status="preliminary")], crash=True
    )
    assert_same_rows(
        intermediate_df,
        [open_row, ("r", timestamp_at_hour(5), timestamp_at_hour(30), 90_000, "slow")],
    )
    final_df = feeder.deliver(
        [message(5, status="preliminary"), message(6, "waiting", hours=24)]
    )
    expected = [
        ("r", timestamp_at_hour(0), timestamp_at_hour(1), 3_600, "on_time"),
        ("waiting", timestamp_at_hour(0), timestamp_at_hour(24), 86_400, "on_time"),
    ]
    assert_same_rows(final_df, expected)


def test_running_job_updates_table_after_each_batch(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = QualityMonitor(spark, tmp_path / "job")
    query = job.start(
        read_stream(spark, tmp_path / "inbox", "lab_feed"), every="100 milliseconds"
    )
    try:
        for number in (1, 2):
            staging_file = tmp_path / "inbox" / ".arriving"
            pq.write_table(
                create_arrow_table("lab_feed", [message(number)]), staging_file
            )
            staging_file.rename(staging_file.with_name(f"{number}.parquet"))
            query.processAllAvailable()
            assert job.result().first().n_messages == number
    finally:
        query.stop()


def test_append_table_read_skips_uncommitted_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(tmp_path / "batch-0000000001"))
    assert table.read().count() == 2


def test_upsert_table_compaction_limits_directories_read(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, seen int", ["id"], merge_every=2
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.write(
            spark.range(batch_id, batch_id + 2).selectExpr("id", f"{batch_id} AS seen"),
            batch_id,
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    run_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert sorted(name[:14] for name in run_dirs) == [
        "run-0000000003",
        "run-0000000004",
    ]
    assert len(table.superseded_folders()) == len(list(tmp_path.glob("run-*"))) - 2


def test_upsert_table_lookup_prunes_files_by_key_range(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, seen int", ["id"], merge_every=2
    )
    with session_settings(spark, {FILE_ROWS_SETTING: "100"}):
        for batch_id in (0, 1):
            table.write(
                spark.range(1000).selectExpr("id", f"{batch_id} AS seen"), batch_id
            )
    matched_df = table.find(spark.range(7, 9))
    assert_same_rows(matched_df, [(7, 1), (8, 1)])
    assert len(matched_df.inputFiles()) <= 2 and len(table.read().inputFiles()) == 32
    assert table.find(spark.range(0)).isEmpty()


def test_newer_results_and_final_messages_skip_history_lookup(spark, tmp_path):
    preliminary_message = message(1, status="preliminary")
    final_message = message(2, hours=1)
    current_results_job = CurrentLabResults(spark, tmp_path / "a")
    turnaround_job = ResultTurnaround(spark, tmp_path / "b")
    for job, history in (
        (current_results_job, current_results_job.by_slot),
        (turnaround_job, turnaround_job.issues),
    ):
        job.store(job.transform(create_df(spark, "lab_feed", [preliminary_message])), 0)
        requested_keys, original_find = [], history.find
        history.find = lambda keys_df, **options: requested_keys.extend(
            keys_df.collect()
        ) or original_find(keys_df, **options)
        job.store(job.transform(create_df(spark, "lab_feed", [final_message])), 1)
        assert not requested_keys
    assert (
        current_results_job.result().first().status == "final"
        and turnaround_job.result().first().wait_seconds == 3600
    )
