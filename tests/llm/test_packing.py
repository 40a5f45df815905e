"""Test that packing preserves all tokens, is contiguous, and uses a near-optimal number of sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wardlight.llm import packing, patterns, queries
from wardlight.llm.tokens import default_tokenizer_path


def assert_contiguous_packing(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 40))
    target = rng.normal(1, 1, 12)
    solution = patterns.nonnegative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and negative_gradient.max() < 1e-8
        and np.allclose(negative_gradient[solution > 0], 0)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.data(), st.integers(1, 200))
def test_plan_preserves_length_histogram(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**12), max_size=30)
    )
    planned_counts = Counter()
    for pattern, count in patterns.plan_patterns(
        histogram, capacity, max_depth=3
    ).items():
        assert sum(pattern) <= capacity and count > 0
        for length in pattern:
            planned_counts[length] += count
    assert planned_counts == histogram


def test_fitted_patterns_outperform_best_fit_on_adversarial_histogram():
    histogram = {33: 600, 18: 600, 17: 600, 14: 1200}
    assert patterns.plan_patterns(histogram, 64).total() == 900
    assert patterns.pack_best_fit(histogram, 64, {}).total() == 1100


def test_fitted_patterns_cover_most_of_realistic_histogram():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 0.9, 200_000).astype(int) % 4096 + 1
    )
    histogram = Counter(lengths.tolist())
    lower_bound = lengths.sum() / 4096
    assert patterns.fit_patterns(histogram, 4096, 6).total() > 0.9 * lower_bound
    assert patterns.plan_patterns(histogram, 4096).total() < 1.001 * lower_bound


def test_sequences_preserve_all_document_tokens(spark, tokenizer):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(rng, 2000)]
    texts += [generate_text(rng, rng.randint(1, 30)) for _ in range(60)]
    rows = [*enumerate(texts), *[(500, "the same row again")] * 40, (None, "no id")]
    pieces = packing.split_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)),
        default_tokenizer_path(),
        64,
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces), 64)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert_contiguous_packing(packed_rows, 64)
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            np.frombuffer(sequences[p.sequence_id], "<u4")[p.offset :][
                : p.length
            ].tolist(),
        )
        for p in packed_rows
    ]
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert_same_rows(actual, expected)
    assert {piece.number for piece in packed_rows} == {"extra"}


def test_packing_is_independent_of_partitioning_and_leaves_invalid_lengths_unassigned(
    spark,
):
    length_expr = "CASE WHEN id = 0 THEN NULL WHEN id = 1 THEN 99 WHEN id % 3 = 0 THEN 7 ELSE id % 20 + 1 END AS length"
    pieces = spark.range(3000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    packed_rows = packing.pack_pieces(pieces.coalesce(1), 32).collect()
    assert_same_rows(packing.pack_pieces(pieces.repartition(5), 32), packed_rows)
    assert {piece.doc_id for piece in packed_rows if piece.sequence_id is None} == {
        0,
        1,
    }
    assert_contiguous_packing([piece for piece in packed_rows if piece.doc_id > 1], 32)


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_pieces(
        packing.split_into_pieces(
            create_documents_df(spark, []), default_tokenizer_path()
        )
    ).isEmpty()


def test_corpus_packing_is_within_one_sequence_of_lower_bound(
    spark, tokenizer, corpus_dir
):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert (
        assert_contiguous_packing(pieces, 4096)
        <= math.ceil(sum(piece.length for piece in pieces) / 4096) + 1
    )
    texts = dict(
        queries.read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for piece in pieces[::20]:
        ids = np.array(
            tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids + [1],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][:4096].tobytes())
