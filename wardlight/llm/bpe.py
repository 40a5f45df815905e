"""Distributed BPE encoding by recursive split and merge, and decoding.

Each text is recursively split in half, ignoring word boundaries, until the leaves are short enough.
Leaves are encoded in parallel across the cluster. Token ids near a split may be wrong, so each merge
re-encodes a window around the boundary, doubling it until its tokens match both sides exactly.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
)

from wardlight.llm.batches import (
    map_groups,
    iter_row_slices,
    broadcast_model,
    get_shuffle_partitions,
    sanitize_text,
)
from wardlight.llm.tokens import ENCODE_BATCH_BYTES, TokenizerCodec

# Exceeds the number of tokens that splitting a special token or a contraction can produce.
_MIN_MATCHING_TOKENS = 16
_INITIAL_WINDOW_RADIUS = 96
_DECODE_ROWS = 512


class EncodedText(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 16_384,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize texts, returning one (id, ids) row per input row.

    Token ids match the tokenizers library exactly. Null or empty texts produce no tokens. Duplicate
    rows and null ids are preserved, and other columns are dropped. Long texts are distributed across
    tasks in chunks of at most about `leaf_chars` characters.
    """
    codec = broadcast_model(docs.sparkSession, TokenizerCodec(tokenizer_path))
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    id_field = f"id {texts.schema['id'].dataType.simpleString()}"
    leaf_schema = f"{id_field}, tree string, leaf int, text string"

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_slices(batch["text"]):
                trees = [
                    split_into_leaves(text, leaf_chars)
                    for text in batch["text"][rows].to_pylist()
                ]
                row_indices = np.repeat(
                    np.arange(len(trees)), [len(leaves) for leaves in trees]
                )
                leaf_indices = np.concatenate(
                    [np.arange(len(leaves), dtype=np.int32) for leaves in trees]
                )
                keys = (
                    batch[rows]
                    .drop_columns("text")
                    .take(row_indices)
                    .append_column("leaf", pa.array(leaf_indices))
                )
                yield keys.append_column(
                    "text", pa.array([leaf for leaves in trees for leaf in leaves])
                )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_slices(batch["text"], ENCODE_BATCH_BYTES):
                yield batch[rows].append_column(
                    "ids", codec.value.encode(batch["text"][rows])
                )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (batch.drop_columns("text") for batch in encode_leaves(batches))

    def merge_leaves(tree: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tree = tree.sort_by("leaf")
        leaves = [
            EncodedText(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(tree["text"], tree["ids"])
        ]
        ids = pa.array([merge_encodings(codec.value, leaves).ids], pa.list_(pa.int32()))
        yield from [pa.record_batch({"id": tree["id"][:1], "ids": ids})] * tree[
            "copies"
        ][0].as_py()

    # Short texts fit in a single leaf, so they are encoded without a shuffle.
    is_short = octet_length("text") <= leaf_chars
    encoded_short = texts.filter(is_short).mapInArrow(
        encode_short_texts, f"{id_field}, ids array<int>"
    )
    tree_key = concat(to_json(struct("id")), sha2("text", 256))
    leaves = (
        texts.filter(~is_short)
        .select("id", tree_key.alias("tree"), "text")
        .mapInArrow(split_texts, leaf_schema)
        .repartition(get_shuffle_partitions(docs.sparkSession), "tree", "leaf")
        .groupBy("id", "tree", "leaf", "text")
        .agg(count("*").alias("copies"))
        .mapInArrow(encode_leaves, f"{leaf_schema}, copies long, ids array<int>")
    )
    encoded_long = map_groups(
        leaves, ["tree"], merge_leaves, f"{id_field}, ids array<int>"
    )
    return encoded_short.unionByName(encoded_long).withColumnRenamed("id", id_column)


def decode_ids(
    encoded: DataFrame,
    tokenizer_path: str,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace `text_column` with each row's decoded token ids, including special tokens.

    Null or empty id arrays decode to an empty string. All rows and other columns are preserved.
    """
    codec = broadcast_model(encoded.sparkSession, TokenizerCodec(tokenizer_path))
    without_text = encoded.drop(text_column)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_ROWS):
                rows = batch[start : start + _DECODE_ROWS]
                yield rows.append_column(
                    text_column, codec.value.decode(rows[ids_column].fill_null([]))
                )

    return without_text.mapInArrow(
        decode_batches,
        without_text.withColumn(text_column, lit(None).cast("string")).schema,
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text into ordered leaves. Only a run of combining marks can make one exceed `leaf_chars`."""
    middle = _skip_combining_marks(text, len(text) // 2)
    if len(text) <= leaf_chars or not 0 < middle < len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encodings(
    codec: TokenizerCodec, leaves: Sequence[EncodedText]
) -> EncodedText:
    """Merge encoded leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_pair(
        codec,
        merge_encodings(codec, leaves[:middle]),
        merge_encodings(codec, leaves[middle:]),
    )


def _merge_pair(
    codec: TokenizerCodec, left: EncodedText, right: EncodedText
) -> EncodedText:
    text = left.text + right.text
    boundary = len(left.text)
    radius = _INITIAL_WINDOW_RADIUS
    while True:
        start = (
            _skip_combining_marks(text, boundary - radius) if radius < boundary else 0
        )
        end = _skip_combining_marks(text, boundary + radius)
        window_ids = codec.encode_one(text[start:end])
        # No match is needed on a side where the window reaches the edge of the text.
        left_splice = right_splice = (0, 0)
        if start > 0:
            left_splice = _find_splice_point(
                left.ids, codec.encode_one(text[start:boundary]), window_ids
            )
        if end < len(text):
            right_splice = _find_splice_point(
                right.ids[::-1],
                codec.encode_one(text[boundary:end])[::-1],
                window_ids[::-1],
            )
        if left_splice and right_splice:
            (n_left, trim_start), (n_right, trim_end) = left_splice, right_splice
            boundary_ids = window_ids[trim_start : len(window_ids) - trim_end]
            parts = [
                left.ids[:n_left],
                boundary_ids,
                right.ids[len(right.ids) - n_right :],
            ]
            return EncodedText(text, np.concatenate(parts))
        radius *= 2


def _find_splice_point(
    side_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the indices in `side_ids` and `window_ids` just past a matching run of tokens, or None.

    The run must cover the same character positions in both. `overlap_ids` encodes their shared text.
    It ends where the side ends and starts where the window starts, so it aligns the two even in
    repetitive text.
    """
    prefix_length = _common_prefix_length(overlap_ids, window_ids)
    suffix_length = _common_prefix_length(overlap_ids[::-1], side_ids[::-1])
    if prefix_length + suffix_length - len(overlap_ids) < _MIN_MATCHING_TOKENS:
        return None
    return (
        len(side_ids) - suffix_length + _MIN_MATCHING_TOKENS,
        len(overlap_ids) - suffix_length + _MIN_MATCHING_TOKENS,
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    return int(np.append(first[:size] != second[:size], True).argmax())


def _skip_combining_marks(text: str, position: int) -> int:
    """Advance `position` past any combining marks, so a split keeps them with their base character."""
    while position < len(text) and unicodedata.category(text[position]).startswith("M"):
        position += 1
    return min(position, len(text))
