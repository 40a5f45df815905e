"""Sparse joins, where most rows have no match, such as joining the history to one incoming batch.

A batch may be too large to broadcast, but a Bloom filter of its keys takes under three bytes per
key. Only rows that pass the filter are shuffled, and the exact join then resolves false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from wardlight.functions.frames import union_by_name
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import (
    get_broadcast_limit,
    fits_broadcast,
    skew_join,
    join_small_table,
)

# Up to this row count, broadcasting the table is faster than building a Bloom filter.
_SMALL_TABLE_ROWS = 50_000
# This many keys per block gives a false positive rate of about 1 in 300.
_KEYS_PER_BLOCK = 40
_BLOCK_BYTES = 104
_HASH, _BLOCK = "_key_hash", "_block"
# A key sets one bit in each of its block's eight words.
_BIT_MASKS = {
    f"_word{word}": f"shiftleft(1L, int(shiftright({_HASH}, {6 * word}) & 63))"
    for word in range(8)
}


def key_hash(keys: Sequence[str]) -> Column:
    """Return the 64-bit key hash used by `KeyFilter`. Null keys are hashed like any other key."""
    return xxhash64(*keys).alias(_HASH)


def _block_index(num_blocks: int) -> Column:
    return pmod(xxhash64(_HASH), lit(num_blocks))


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter of join keys. False positives are possible; false negatives are not.

    Its size is capped at the broadcast limit. Beyond that, more keys raise the false positive rate.
    """

    words: DataFrame
    blocks: int

    @classmethod
    def of(cls, hashes_df: DataFrame) -> "KeyFilter":
        """Build a filter from a `key_hash` column.

        The input is read twice, so it should be materialized or cheap to recompute.
        """
        num_blocks = max(
            min(
                hashes_df.count() // _KEYS_PER_BLOCK,
                get_broadcast_limit(hashes_df.sparkSession) // _BLOCK_BYTES,
            ),
            1,
        )
        by_block = (
            hashes_df.select(_HASH)
            .withColumn(_BLOCK, _block_index(num_blocks))
            .repartition(_BLOCK)
            .groupBy(_BLOCK)
        )
        return cls(
            materialize(
                by_block.agg(
                    *[
                        expr(f"bit_or({mask}) AS {word}")
                        for word, mask in _BIT_MASKS.items()
                    ]
                )
            ),
            num_blocks,
        )

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without a shuffle.

        Rows with the same key always end up in the same output.
        """
        hashed_df = df.select("*", key_hash(keys)).withColumn(
            _BLOCK, _block_index(self.blocks)
        )
        probed_df = hashed_df.join(broadcast(self.words), _BLOCK, "left")
        might_match = expr(
            " AND ".join(
                f"(coalesce({word}, 0) & {mask}) != 0"
                for word, mask in _BIT_MASKS.items()
            )
        )
        return probed_df.filter(might_match).drop(
            _HASH, _BLOCK, *_BIT_MASKS
        ), probed_df.filter(~might_match).drop(_HASH, _BLOCK, *_BIT_MASKS)


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup_df` of any size when few rows match, shuffling only possible matches.

    Returns the same result as `skew_join`. Both sides are read more than once, so they should be
    materialized or cheap to recompute.
    """
    keys = list(keys)
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        # Equal values of different types hash differently.
        return join_small_table(df, lookup_df, keys, how)
    if lookup_df.count() <= _SMALL_TABLE_ROWS and fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    candidates_df, unmatched_df = KeyFilter.of(lookup_df.select(key_hash(keys))).split(
        df, keys
    )
    joined_df = skew_join(candidates_df, lookup_df, keys, how)
    return (
        union_by_name([joined_df, unmatched_df])
        if how in ("left", "left_anti")
        else joined_df
    )
