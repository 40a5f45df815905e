"""Test that a star schema refresh is incremental where possible and always matches the warehouse."""

from tests.support import (
    LARGE_BATCH_CONF,
    assert_same_rows,
    create_clinical_dfs,
    create_df,
    create_df_from_tuples,
    generate_observations,
    measured_traffic,
)
from wardlight.plans import star, updates
from wardlight.session import session_settings
from wardlight.sources.warehouse import Warehouse


def test_refresh_after_append_does_not_rewrite_existing_facts(spark, tmp_path):
    observations = generate_observations(5010)
    star_dir = str(tmp_path / "star")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    patients = [{"patient_id": observations[0]["patient_id"]}]
    warehouse.replace(
        create_clinical_dfs(spark, patients=patients, observations=observations[:5000])
    )
    star.publish_warehouse(spark, warehouse.folder, star_dir)
    warehouse.append(
        create_clinical_dfs(spark, observations=observations[5000:]), "monday"
    )
    with session_settings(spark, LARGE_BATCH_CONF), measured_traffic(
        spark, tmp_path
    ) as metrics:
        star.publish_warehouse(spark, warehouse.folder, star_dir)
    facts = (
        Warehouse.open(spark, star_dir)
        .table("fact_observations")
        .select("observation_id", "patient_key")
    )
    assert_same_rows(
        facts,
        [
            (row["observation_id"], int(index < 10))
            for index, row in enumerate(observations)
        ],
    )
    # Of the existing data, only the 500 patient IDs are reprocessed, to check for late-arriving patients.
    assert metrics.written_rows < 600 and metrics.shuffled_rows < 2000


def test_refresh_handles_late_arriving_patient_and_retracted_observation(
    spark, tmp_path
):
    def build_observations(*rows):
        return {
            "observations": create_df_from_tuples(
                spark, "observations", "observation_id patient_id", rows
            )
        }

    def publish_and_read_facts():
        star.publish_warehouse(spark, warehouse.folder, star_dir)
        return (
            Warehouse.open(spark, star_dir)
            .table("fact_observations")
            .select("observation_id", "patient_key")
        )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    star_dir = str(tmp_path / "star")
    initial = build_observations(
        ("1", "known"),
        ("2", "late"),
        ("2", "late"),
        (None, "late"),
        ("3", "never"),
        ("4", None),
    )
    warehouse.replace(
        create_clinical_dfs(spark, patients=[{"patient_id": "known"}]) | initial
    )
    publish_and_read_facts()
    warehouse.append(
        create_clinical_dfs(spark, patients=[{"patient_id": "late"}])
        | build_observations(("5", "never")),
        "monday",
    )
    expected = [("1", 1), ("2", 2), ("2", 2), (None, 2), ("3", 0), ("4", 0), ("5", 0)]
    assert_same_rows(publish_and_read_facts(), expected)
    retraction = {"message_id": 1, "observation_id": "1", "status": "entered-in-error"}
    updates.apply_lab_messages(warehouse, create_df(spark, "lab_feed", [retraction]))
    assert_same_rows(publish_and_read_facts(), expected[1:])
