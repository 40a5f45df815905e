"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def hash_sample(df: DataFrame, sample_size: int, *keys: Column | str) -> DataFrame:
    """Return the `sample_size` rows with the smallest key hashes, or all rows if there are fewer.

    A pre-filter keeps about twice that many rows, so the final selection task never sees the whole table.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    key_hash = xxhash64(*keys)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(sample_size)
    )
