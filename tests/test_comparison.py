"""Tests that release comparison detects every change while shuffling only digests for unchanged rows."""

from tests.support import (
    LARGE_BATCH_CONF,
    assert_same_rows,
    create_clinical_dfs,
    create_df_from_tuples,
    generate_observations,
    measured_traffic,
)
from wardlight.plans import versions
from wardlight.scaling.scratch import materialize
from wardlight.schemas import PATIENTS
from wardlight.session import session_settings
from wardlight.sources.warehouse import Warehouse


def test_unchanged_rows_are_shuffled_once_and_only_as_digests(spark, tmp_path):
    old_rows = generate_observations(5000)
    amended_rows = [{**row, "status": "amended"} for row in old_rows[:100]]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for observations in (old_rows, amended_rows + old_rows[100:]):
        warehouse.replace(create_clinical_dfs(spark, observations=observations))
    with session_settings(spark, LARGE_BATCH_CONF), measured_traffic(
        spark, tmp_path
    ) as metrics:
        changes = versions.compare_releases(
            spark, warehouse.folder, 1, 2, str(tmp_path / "log")
        ).toArrow()
    assert_same_rows(
        changes,
        [
            ("observations", row["observation_id"], "changed", 1, 1, "status")
            for row in amended_rows
        ],
    )
    assert metrics.shuffled_rows < 1.2 * 2 * len(old_rows)
    assert metrics.shuffled_bytes < 50 * 2 * len(old_rows)


def test_detects_values_shifted_between_columns_and_changes_in_hot_keys(
    spark, as_on_a_cluster
):
    hot_key_rows = [
        (patient_id, str(i % 15), None)
        for patient_id in (None, "hot", "calm")
        for i in range(30)
    ]
    before = [
        ("moved", "a", None),
        ("cut", "a,b", "c"),
        ("emptied", None, None),
        ("hot", "1", None),
    ]
    after = [
        ("moved", None, "a"),
        ("cut", "a", "b,c"),
        ("emptied", "", None),
        (None, "other", None),
    ]
    old_df, new_df = (
        create_df_from_tuples(
            spark, "patients", "patient_id gender birth_date", hot_key_rows + rows
        )
        for rows in (before, after)
    )
    change_log_df = materialize(
        versions.build_change_log(
            old_df,
            new_df,
            PATIENTS,
            versions.find_changed_records(old_df, new_df, PATIENTS),
        )
    )
    expected = [
        ("moved", 1, 1, "gender,birth_date"),
        ("cut", 1, 1, "gender,birth_date"),
        ("emptied", 1, 1, "gender"),
        ("hot", 31, 30, ""),
        (None, 30, 31, "gender"),
    ]
    assert_same_rows(
        versions.summarize_changes(change_log_df, PATIENTS).drop(
            "table_name", "change"
        ),
        expected,
    )
