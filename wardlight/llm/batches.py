"""Helpers for processing a Spark task's Arrow batches in bounded slices and computing array offsets."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Small enough for per-character arrays to fit in the CPU cache.
MAX_SLICE_BYTES = 512 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its class definition. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Each batch is copied several times outside the JVM heap, where executor memory is limited.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "4m"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(col_name: str) -> Column:
    """Replace invalid UTF-8 sequences in a text column and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def iter_row_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most `max_bytes`. An oversized row gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the slices' memory.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, col_name: str
) -> Column:
    """Apply `func` to a sanitized text column as an Arrow UDF, one bounded slice of rows at a time."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_row_slices(texts)]
        )

    return arrow_udf(process_slices, return_type)(sanitize_text(col_name))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Group by non-null `keys` and apply `func` to each group. The caller must bound the group size.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch. The partitions are
    not coalesced, because each group is expensive to process relative to its size in bytes.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _iter_groups(batches, keys):
            yield from func(group)

    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned_df.sortWithinPartitions(*keys).mapInArrow(
        process_groups, output_schema
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    group_slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        starts = find_run_starts(*key_columns)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            key = [column[start] for column in key_columns]
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:stop])
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split `values` into a list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
