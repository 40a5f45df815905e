"""Skew-resistant joins for data in which one key holds a large share of the rows.

Clinical data has such hot keys: a shared record for unidentified patients, the null id, the most
common lab. Adaptive query execution alone does not handle them, because it cannot split a join whose
other side comes directly from an aggregation on the same key, as every cohort does.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

HOT_ROWS_SETTING = "spark.wardlight.hotKeyRows"
BROADCAST_SETTING = "spark.wardlight.broadcastBytes"

_DEFAULT_HOT_ROWS = 25_000
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Hash table overhead per row, in bytes.
_ROW_OVERHEAD = 24
# A key outside the 1,000 most frequent holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100
# Salt buckets are hash partitioned. Several small buckets per partition even out collisions.
_SLICE_FACTOR = 4
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that are too large for one task, mapped to their salt bucket counts.

    This only affects partitioning. Results are the same whichever keys it holds.
    """

    slices: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices)

    def include(self, keys: Sequence[str]) -> Column:
        """Return whether a row's key is hot. The result is never null."""
        return xxhash64(*keys).isin(list(self.slices))

    def width(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        map_entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.slices.items()
        )
        return when(
            self.include(keys), expr(f"map({map_entries})")[xxhash64(*keys)]
        ).otherwise(1)

    def salt(self, rows: DataFrame, keys: Sequence[str]) -> Column:
        """Return a row's zero-based salt. The hash includes the partition id to spread duplicate rows."""
        if not self:
            return lit(0)
        row_hash = F.hash(*rows.columns, spark_partition_id())
        return when(self.include(keys), pmod(row_hash, self.width(keys))).otherwise(0)


# For rows that an aggregation has already reduced to a few per key.
NO_HOT_KEYS = HotKeys({})


def find_hot_keys(rows: DataFrame, keys: Sequence[str], keep_whole: int = 0) -> HotKeys:
    """Detect hot keys by sampling the key columns in one pass, and assign salt buckets to each.

    A key with at most `keep_whole` rows is never reported. The total number of buckets is at most
    four per shuffle partition plus one per key.
    """
    conf = rows.sparkSession.conf
    row_threshold = max(
        int(conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS))), keep_whole + 1
    )
    sample_threshold = min(row_threshold, max(_SAMPLES_PER_HOT_KEY, keep_whole + 1))
    hot_key_counts = (
        rows.select(*keys)
        .sample(fraction=sample_threshold / row_threshold, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
        .filter(col("count") >= sample_threshold)
        .orderBy(desc("count"), "key")
        .take(_MAX_HOT_KEYS)
    )
    total_hot_samples = sum(count for _, count in hot_key_counts)
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    bucket_size = (
        max(total_hot_samples / num_partitions, sample_threshold) / _SLICE_FACTOR
    )
    return HotKeys(
        {key_hash: math.ceil(count / bucket_size) for key_hash, count in hot_key_counts}
    )


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed, to a `lookup_df` of any size with few rows per key.

    Rows with a hot key are salted, and only that key's lookup rows are replicated once per salt.
    Pass `hot` if the hot keys are already known, or are cheaper to detect upstream of `rows`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup cannot keep unmatched table rows, as {how!r} would."
        )
    keys = list(keys)
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, keys, how)
    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(f"Both sides of a lookup must give {keys} the same types.")
    salted_df = rows.withColumn(_SALT, hot.salt(rows, keys))
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), hot.width(keys) - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn`, whose steps must aggregate only within a key, with one shared shuffle.

    Rows with hot keys skip the initial repartition, so each step distributes them independently.
    """
    hot = find_hot_keys(rows, keys)
    non_hot_df = aggregate_fn(rows.filter(~hot.include(keys)).repartition(*keys))
    return (
        non_hot_df.unionByName(aggregate_fn(rows.filter(hot.include(keys))))
        if hot
        else non_hot_df
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a lookup table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured, uncompressed size of `df` is within the broadcast limit."""
    limit = get_broadcast_limit(df.sparkSession)
    # If the planner's estimate exceeds the limit, a row count may rule out a broadcast without a full scan.
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if limit < 0 or estimated_bytes > limit and df.count() * _ROW_OVERHEAD > limit:
        return False
    measured_bytes = df.agg(
        F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD)
    ).first()[0]
    return (measured_bytes or 0) <= limit


def join_small_table(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a materialized lookup table that is expected to be small, such as a code list.

    The table is measured first: it is broadcast if it fits, and joined with `skew_join` otherwise.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return skew_join(rows, lookup_df, keys, how)
