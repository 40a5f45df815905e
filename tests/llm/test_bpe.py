"""Test that tree-merged BPE encodings exactly match the token IDs from the tokenizers library."""

import hashlib
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wardlight.llm import bpe, queries
from wardlight.llm.tokens import TokenizerCodec, default_tokenizer_path

# Fragments that can be split across a leaf or window boundary.
EDGE_CASE_FRAGMENTS = [
    "a",
    "ab",
    "the",
    "'s",
    "'ll",
    "'",
    "!",
    " ",
    "\n",
    "7",
    "é",
    "́",
    "̖",
    "ᄀ",
    "ᅡ",
    "ᆨ",
    "İ",
    "Σ",
    "語",
    "😀",
    "<|endoftext|>",
    "<|",
    "|>",
]


def generate_edge_case_text(rng):
    fragments = rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 6))
    return "".join(
        rng.choice(fragments) * rng.choice([1, 1, 1, 1, 2, 3, 40, 150])
        for _ in range(rng.randint(1, 40))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_merged_leaf_encodings_match_full_text_encoding(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    codec = TokenizerCodec(path)
    reference_tokenizer = Tokenizer.from_file(path)
    for _ in range(150):
        text = generate_edge_case_text(rng)
        leaves = bpe.split_into_leaves(text, rng.choice([90, 300, 700]))
        leaf_token_ids = codec.encode(pa.array(leaves))
        encoded = [
            bpe.EncodedText(leaf, ids.values.to_numpy())
            for leaf, ids in zip(leaves, leaf_token_ids)
        ]
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.merge_encodings(codec, encoded).ids.tolist() == expected, text
        decoded = codec.decode(pa.array([expected], pa.list_(pa.int32())))
        assert decoded.to_pylist() == [
            reference_tokenizer.decode(expected, skip_special_tokens=False)
        ]


def test_merge_reencodes_only_small_windows_for_text_without_spaces():
    codec = TokenizerCodec(default_tokenizer_path())
    text = generate_text(random.Random(2), 20_000).replace(" ", "")
    leaves = [
        bpe.EncodedText(leaf, codec.encode_one(leaf))
        for leaf in bpe.split_into_leaves(text, 8192)
    ]
    original_encode = codec.encode_one
    window_sizes = []
    codec.encode_one = lambda window: window_sizes.append(
        len(window)
    ) or original_encode(window)
    assert (
        bpe.merge_encodings(codec, leaves).ids.tolist()
        == original_encode(text).tolist()
    )
    assert len(leaves) > 8 and max(window_sizes) < 1000


def test_encodes_and_decodes_edge_case_long_and_duplicate_rows(spark, tokenizer):
    rng = random.Random(3)
    long_text = generate_text(rng, 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, long_text[::-1]),
        (None, long_text),
    ]
    rows += [(21, "x" * 9000), (22, " " * 900)]
    encoded_df = bpe.encode_texts(
        with_conflicting_columns(create_documents_df(spark, rows)),
        default_tokenizer_path(),
        leaf_chars=500,
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_same_rows(
        bpe.decode_ids(encoded_df, default_tokenizer_path()),
        [
            (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ],
    )


def test_decoding_null_ids_overwrites_text_with_empty_string(spark):
    df = spark.sql("SELECT 'old' AS text, CAST(NULL AS array<int>) AS ids")
    assert_same_rows(bpe.decode_ids(df, default_tokenizer_path()), [(None, "")])


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode_texts(
        create_documents_df(spark, []), default_tokenizer_path()
    ).isEmpty()


def test_corpus_digests_match_reference_tokenizer(spark, tokenizer, corpus_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{corpus_dir}/documents.parquet")
    encodings = tokenizer.encode_batch_fast(
        docs["text"].to_pylist(), add_special_tokens=False
    )
    expected = [
        (
            doc_id,
            len(e.ids),
            sha256_hex(" ".join(map(str, e.ids))),
            sha256_hex(tokenizer.decode(e.ids, skip_special_tokens=False)),
        )
        for doc_id, e in zip(docs["doc_id"].to_pylist(), encodings)
    ]
    assert_same_rows(queries.token_digests(spark, corpus_dir), expected)
