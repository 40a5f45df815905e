"""Helpers for upserting newer record versions into existing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

# Sort key for a lab result's messages, oldest first.
MESSAGE_ORDER = ("issued_at", "message_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`.

    Unlike a ranking window, partial aggregation keeps one row per key in each task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*").select(*df.columns)


def compare_with_applied(
    incoming: DataFrame,
    applied: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `is_newer` and `is_older` by comparing `order_by` with the applied version of each key."""
    version = struct(*order_by)
    applied_version = col("earlier")
    return (
        incoming.join(
            applied.select(*keys, version.alias("earlier")), list(keys), "left"
        )
        .withColumn("is_newer", coalesce(version > applied_version, lit(True)))
        .withColumn("is_older", coalesce(version < applied_version, lit(False)))
        .drop("earlier")
    )
