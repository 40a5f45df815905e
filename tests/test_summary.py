"""Tests that saving the patient summary shuffles and writes historical record IDs only once."""

from tests.support import (
    assert_same_rows,
    create_clinical_dfs,
    generate_observations,
    measured_traffic,
)
from wardlight.plans.summary import save_patient_summary
from wardlight.scaling.layout import FILE_ROWS_SETTING
from wardlight.scaling.skew import HOT_ROWS_SETTING
from wardlight.session import session_settings
from wardlight.sources.warehouse import Warehouse


def test_counted_ids_are_shuffled_and_written_once(spark, tmp_path):
    observations = generate_observations(5000)
    observations += [
        {**row, "patient_id": "hot"} for row in observations[:200]
    ] * 2 + observations[:5]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    regular_patient_id = observations[0]["patient_id"]
    patients = [{"patient_id": regular_patient_id}, {"patient_id": "hot"}]
    warehouse.replace(
        create_clinical_dfs(spark, patients=patients, observations=observations)
    )
    settings = {FILE_ROWS_SETTING: "1000", HOT_ROWS_SETTING: "100"}
    with session_settings(spark, settings), measured_traffic(
        spark, tmp_path
    ) as metrics:
        summary_df = save_patient_summary(warehouse)
    assert_same_rows(
        summary_df, [(regular_patient_id, 0, 0, 10, "new"), ("hot", 0, 0, 200, "new")]
    )
    assert warehouse.release == 2
    assert metrics.shuffled_rows < 1.5 * len(
        observations
    ) and metrics.written_rows < 1.5 * len(observations)
