"""Hash-partitioned Parquet layout that supports key lookups without a full table scan."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wardlight.scaling.skew import find_hot_keys
from wardlight.sources import files

FILE_ROWS_SETTING = "spark.wardlight.fileRows"

_DEFAULT_FILE_ROWS = 1_000_000
_RANGE_COLUMN = "key_range"


def get_max_rows_per_file(spark: SparkSession) -> int:
    """Return the row limit per file, which bounds the rows read or rewritten when a single row changes."""
    return int(spark.conf.get(FILE_ROWS_SETTING, str(_DEFAULT_FILE_ROWS)))


def compute_range_count(df: DataFrame) -> int:
    """Return the smallest power-of-two number of key ranges for which an average range fits in one file."""
    return (
        1
        << max(
            math.ceil(df.count() / get_max_rows_per_file(df.sparkSession)) - 1, 0
        ).bit_length()
    )


def _key_range(keys: Sequence[str], num_ranges: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_ranges))


def _deduplicate_by_range(
    df: DataFrame, keys: Sequence[str], num_ranges: int
) -> DataFrame:
    """Partition by key range and deduplicate in the same shuffle. Hot-key rows are partitioned by all columns."""
    is_hot = find_hot_keys(df, keys).include(keys)
    with_range = df.withColumn(_RANGE_COLUMN, _key_range(keys, num_ranges).cast("int"))
    unskewed = (
        with_range.filter(~is_hot).repartitionById(num_ranges, _RANGE_COLUMN).distinct()
    )
    return unskewed.union(with_range.filter(is_hot).distinct()).sortWithinPartitions(
        _RANGE_COLUMN, *keys
    )


def write_ranges(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    num_ranges: int = 1,
    distinct: bool = False,
) -> None:
    """Overwrite `path`, partitioning by key range if there are several. Skewed ranges are split across tasks.

    With `distinct`, rows are deduplicated without an extra shuffle.
    """
    if num_ranges == 1:
        writer = (df.distinct() if distinct else df).write
    elif distinct:
        writer = _deduplicate_by_range(df, keys, num_ranges).write.partitionBy(
            _RANGE_COLUMN
        )
    else:
        writer = (
            df.withColumn(_RANGE_COLUMN, _key_range(keys, num_ranges))
            .hint("rebalance", _RANGE_COLUMN)
            .write.partitionBy(_RANGE_COLUMN)
        )
    writer.option("maxRecordsPerFile", get_max_rows_per_file(df.sparkSession)).mode(
        "overwrite"
    ).parquet(path)


def get_affected_ranges(
    lookup_df: DataFrame, keys: Sequence[str], num_ranges: int
) -> list[int]:
    """Return the range ids for the keys in `lookup_df`, collecting at most `num_ranges` values to the driver."""
    return (
        [
            row[0]
            for row in lookup_df.select(_key_range(keys, num_ranges))
            .distinct()
            .collect()
        ]
        if num_ranges > 1
        else [0]
    )


def list_range_folders(
    spark: SparkSession, path: str, num_ranges: int, range_ids: Iterable[int]
) -> list[str]:
    """List the partition folders under `path` for `range_ids`, which may come from a finer partitioning."""
    if num_ranges == 1:
        return [path]
    partition_values = ",".join(
        map(str, {range_id % num_ranges for range_id in range_ids})
    )
    return files.glob_paths(
        spark, files.join(path, f"{_RANGE_COLUMN}={{{partition_values}}}")
    )
