"""Per-patient date windows for operators that must preserve individual rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import unix_date

from wardlight.scaling.skew import find_hot_keys, skew_join


def patient_day_window() -> WindowSpec:
    """Return a per-patient window ordered by `day`. Range frames are in days; same-day rows are peers."""
    return Window.partitionBy("patient_id").orderBy(unix_date("day"))


def annotate_days(
    df: DataFrame, annotate: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Apply `annotate`, which adds columns that depend only on a patient's days and the row's day.

    Non-skewed patients are windowed directly in a single shuffle. For hot keys, the window runs over
    distinct days only and the result is joined back. The DataFrames are returned separately so that
    a downstream per-patient step can reuse the first one's partitioning.
    """
    hot_keys = find_hot_keys(df, ["patient_id"])
    if not hot_keys:
        return [annotate(df)]
    is_hot = hot_keys.include(["patient_id"])
    join_keys = ["patient_id", "day"]
    hot_df = df.filter(is_hot)
    return [
        annotate(df.filter(~is_hot)),
        skew_join(hot_df, annotate(hot_df.select(*join_keys).distinct()), join_keys),
    ]
