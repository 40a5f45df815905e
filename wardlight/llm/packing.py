"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Only the length histogram is collected to the driver to plan the packing patterns. Each piece is
then assigned a position based on its length and its row number among pieces of that length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    struct,
    when,
)

from wardlight.llm.batches import (
    ranges,
    iter_row_slices,
    broadcast_model,
    sanitize_text,
)
from wardlight.llm.numbering import with_row_number
from wardlight.llm.patterns import Pattern, plan_patterns
from wardlight.llm.tokens import ENCODE_BATCH_BYTES, TokenizerCodec
from wardlight.scaling.scratch import materialize

# Pieces of each length are numbered in hash buckets. The target bucket size is this fraction of all
# pieces, with a minimum of 128 rows.
_SLICE_SHARE, _MIN_SLICE_ROWS = 1 / 16_384, 128
_PLACEMENT_FIELDS = (
    "place_length",
    "first_number",
    "end_number",
    "each",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    eos_token_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it into `capacity`-token pieces plus a remainder.

    Returns (id, piece, start, length, ids), where `start` is the token offset in the document and
    `ids` holds token ids as little-endian uint32. A null or empty text produces only `eos_token_id`.
    Duplicate rows produce duplicate pieces. Other columns are dropped.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, TokenizerCodec(tokenizer_path))
    texts_df = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], ENCODE_BATCH_BYTES):
                yield _build_pieces_batch(
                    batch["id"][row_slice],
                    broadcast_codec.value.encode(batch["text"][row_slice]),
                    capacity,
                    eos_token_id,
                )

    id_type = texts_df.schema["id"].dataType.simpleString()
    pieces_df = texts_df.mapInArrow(
        tokenize_and_split,
        f"id {id_type}, piece int, start long, length long, ids binary",
    )
    return pieces_df.withColumnRenamed("id", id_column)


def _build_pieces_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_token_id).astype(
        "<u4"
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.array(
                [
                    piece.tobytes()
                    for piece in np.split(token_ids, np.cumsum(piece_lengths)[:-1])
                ],
                pa.binary(),
            ),
        }
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 4096,
    max_depth: int = 6,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add or replace `sequence_id` and `offset` to pack the pieces contiguously into few sequences.

    Patterns of up to `max_depth` lengths are fitted to the histogram by non-negative least squares;
    pieces remaining after rounding are packed by best fit. All rows and columns are preserved, and
    duplicate rows get separate positions. The result does not depend on partitioning. Empty input
    returns no rows. Both columns are null if `length` is null or outside 1 to `capacity`.
    """
    spark = pieces_df.sparkSession
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"))
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("long")
    )
    keyed_df = pieces_df.select(
        length.alias("length"),
        col(id_column).alias("id"),
        "piece",
        struct("*").alias("row"),
    )
    histogram = dict(keyed_df.filter("length > 0").groupBy("length").count().collect())
    rows_per_bucket = max(_SLICE_SHARE * sum(histogram.values()), _MIN_SLICE_ROWS)
    bucket_counts = [
        math.ceil(histogram.get(n, 1) / rows_per_bucket) for n in range(capacity + 1)
    ]
    num_buckets = expr(f"array({', '.join(map(str, bucket_counts))})")[
        col("length").cast("int")
    ]
    numbered_df = with_row_number(
        keyed_df, "length", ["id", "piece"], "number", num_buckets
    )
    # Safe to broadcast: placements are bounded by the patterns, which depend on capacity, not corpus size.
    placements_df = broadcast(
        _build_placements_df(spark, plan_patterns(histogram, capacity, max_depth))
    )
    join_condition = expr(
        "length = place_length AND number >= first_number AND number < end_number"
    )
    return numbered_df.join(placements_df, join_condition, "left").selectExpr(
        "row.*",
        "first_sequence + (number - first_number) div each AS sequence_id",
        "first_offset + (number - first_number) % each * length AS offset",
    )


def _build_placements_df(spark: SparkSession, plan: Mapping[Pattern, int]) -> DataFrame:
    """Build one row per run of equal lengths in a pattern, with the row number range of its pieces."""
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            run_size = len(list(run))
            placements.append(
                (
                    length,
                    assigned_counts[length],
                    assigned_counts[length] + run_size * repeats,
                    run_size,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += run_size * repeats
            offset += run_size * length
        sequence_id += repeats
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_FIELDS)).T
    return spark.createDataFrame(pa.table(dict(zip(_PLACEMENT_FIELDS, columns))))


def assemble_sequences(packed_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Concatenate pieces in offset order into one (sequence_id, ids, documents, offsets) row per sequence.

    The offsets mark where each document starts, for building attention masks.
    """
    piece_struct = struct("offset", col(id_column).alias("id"), "ids")
    grouped = packed_df.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(
        array_sort(collect_list(piece_struct)).alias("members")
    ).selectExpr(
        "sequence_id",
        "aggregate(members.ids, binary(''), (written, ids) -> concat(written, ids)) AS ids",
        "members.id AS documents",
        "members.offset AS offsets",
    )
