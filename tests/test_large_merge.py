"""Test that merging a batch too large to broadcast does not shuffle the existing table."""

from tests.support import (
    LARGE_BATCH_CONF,
    assert_same_rows,
    make_bundle_json,
    make_bundle_line_rows,
    generate_observations,
    measured_traffic,
    write_test_tables,
)
from wardlight.plans.updates import merge_bundles_into_warehouse
from wardlight.session import session_settings


def test_merge_and_outcome_report_do_not_shuffle_existing_table(spark, tmp_path):
    observation_rows = generate_observations(10_100)
    ids = [row["observation_id"] for row in observation_rows]
    payload = make_bundle_json(
        *[
            {"resourceType": "Observation", "id": record_id, "status": "amended"}
            for record_id in ids[-200:]
        ]
    )
    data_dir = write_test_tables(
        tmp_path / "data",
        {
            "observations": observation_rows[:10_000],
            "bundle_lines": make_bundle_line_rows(payload),
        },
    )
    with session_settings(spark, LARGE_BATCH_CONF), measured_traffic(
        spark, tmp_path
    ) as metrics:
        merged = (
            merge_bundles_into_warehouse(spark, data_dir)
            .select("record_id", "detail", "outcome")
            .toArrow()
        )
    outcomes = (
        [("final", "kept")] * 9900
        + [("amended", "replaced")] * 100
        + [("amended", "inserted")] * 100
    )
    assert_same_rows(
        merged,
        [
            (record_id, *outcome)
            for record_id, outcome in zip(ids, outcomes, strict=True)
        ],
    )
    assert metrics.shuffled_rows < 5000
