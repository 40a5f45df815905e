"""Per-patient event timelines of visits, diagnoses and lab results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from wardlight.functions.dates import try_parse_date
from wardlight.functions.frames import union_by_name
from wardlight.scaling.ordering import AdjacentValue, RunningTotal, ordered_window
from wardlight.scaling.skew import find_hot_keys
from wardlight.schemas import CONDITIONS, ENCOUNTERS, OBSERVATIONS, Table

# Sort order for events on the same day.
_EVENT_TYPES = ["encounter", "condition", "observation"]


def _select_events(df: DataFrame, table: Table, code_column: str) -> DataFrame:
    return df.filter("patient_id IS NOT NULL").select(
        "patient_id",
        try_parse_date(table.date_column).alias("day"),
        lit(_EVENT_TYPES.index(table.resource_type.lower())).alias("kind"),
        col(table.key).alias("record_id"),
        col(code_column).alias("code"),
    )


def patient_timeline(
    encounters: DataFrame, conditions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each patient's distinct events with valid dates, numbered from 1, with the gaps in days.

    Events of hot patient ids are numbered in slices, so no single task has to process them all.
    """
    events = union_by_name(
        [
            _select_events(encounters, ENCOUNTERS, "encounter_class"),
            _select_events(conditions, CONDITIONS, "snomed_code"),
            _select_events(observations, OBSERVATIONS, "loinc_code"),
        ]
    )
    numbered_events = ordered_window(
        events.filter("day IS NOT NULL"),
        group=["patient_id"],
        order=["day", "kind", "record_id", "code"],
        measures={"event_no": RunningTotal(), "day_before": AdjacentValue("day")},
        hot=find_hot_keys(events, ["patient_id"]),
        distinct=True,
    )
    return numbered_events.select(
        "patient_id",
        "event_no",
        col("day").cast("string").alias("event_date"),
        lit(_EVENT_TYPES)[col("kind")].alias("kind"),
        "record_id",
        "code",
        datediff("day", "day_before").alias("days_since_previous"),
    )
