"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wardlight.llm import jaccard, queries
from wardlight.llm.shingles import SimilarityConfig


def get_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(rows):
    """Return (left index, right index, similarity) for all row pairs with Jaccard similarity >= 0.8."""
    shingle_sets = [get_shingles(text) for _, text in rows]
    pairs = (
        (i, j, shingle_sets[i], shingle_sets[j])
        for i, j in combinations(range(len(rows)), 2)
    )
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for i, j, a, b in pairs
        if 0 < 0.7 * len(a) < len(b) < len(a) / 0.7
    )
    return [
        (i, j, overlap / (total_size - overlap))
        for i, j, overlap, total_size in overlaps
        if 5 * overlap >= 4 * (total_size - overlap)
    ]


def compute_expected_classes(rows):
    classes = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j, _ in brute_force_similar_pairs(rows):
        link_counts[i], link_counts[j], merged_class = (
            link_counts[i] + 1,
            link_counts[j] + 1,
            classes[i] | classes[j],
        )
        for member in merged_class:
            classes[member] = merged_class
    class_doc_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in classes
    ]
    return [
        (doc_id, min(member_ids, default=None), count)
        for (doc_id, _), member_ids, count in zip(rows, class_doc_ids, link_counts)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1) + "x"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    original = generate_text(rng, 150)
    long_text = generate_text(rng, 30_000)
    shared_prefix = generate_text(rng, 60)
    words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(70)],
        *[original] * 40,
        *[
            " ".join(words[start : start + 100]) for start in range(0, 200, 8)
        ],  # Transitive chain with disjoint endpoints
        *[
            " ".join(words[380:end]) for end in (387, 388, 389)
        ],  # The last two have a similarity of exactly 0.8
        *[f"{shared_prefix} {generate_text(rng, 25)}" for _ in range(30)],
        *[generate_text(rng, 40) for _ in range(30)],
        long_text,
        apply_random_edits(rng, long_text, 300),
        f"{long_text[:20_000]} {generate_text(rng, 25_000)}",
        "Two  words",
        "two\nWORDS",
        "two words more",
        None,
        "",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (900, "a repeated row"),
        (900, "a repeated row"),
        (None, original),
        (None, "alone"),
    ]


@pytest.mark.parametrize("tile_texts", [jaccard.TEXTS_PER_TILE, 16])
def test_classes_and_link_counts_match_brute_force_regardless_of_tile_size(
    spark, as_on_a_cluster, rows, tile_texts
):
    result_df = jaccard.assign_similarity_classes(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tile_texts=tile_texts,
    )
    assert_same_rows(result_df, compute_expected_classes(rows))


def test_similar_pairs_report_exact_similarity(spark, rows):
    first_id_by_text = {
        text: doc_id for doc_id, text in reversed(rows) if doc_id is not None
    }
    distinct_rows = sorted((doc_id, text) for text, doc_id in first_id_by_text.items())
    expected = [
        (distinct_rows[i][0], distinct_rows[j][0], similarity)
        for i, j, similarity in brute_force_similar_pairs(distinct_rows)
    ]
    assert 0.8 in {similarity for *_, similarity in expected}
    assert_same_rows(
        jaccard.find_similar_pairs(create_documents_df(spark, rows), tile_texts=32),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_class(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    expected = {
        row
        for row, (doc_id, class_id, _) in zip(rows, compute_expected_classes(rows))
        if doc_id == class_id
    }
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(expected))


def test_links_large_near_duplicate_group_without_pairwise_comparison(spark):
    class SizeLimitedConfig(SimilarityConfig):
        def links(self, texts, signatures, eligible):
            assert (
                len(texts) <= jaccard.TEXTS_PER_TILE
            ), "Only homes that are not crowded may compare pairs."
            return super().links(texts, signatures, eligible)

    original = generate_text(random.Random(3), 100)
    variants = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{original} ', id) AS text"
    )
    result_df = jaccard.assign_similarity_classes(variants, SizeLimitedConfig())
    assert_same_rows(
        result_df.groupBy("class_id", "n_links").count(), [(0, 5999, 6000)]
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rng, config = random.Random(2), SimilarityConfig()
    originals = [generate_text(rng, 184) for _ in range(300)]
    similar_texts, dissimilar_texts = (
        [apply_random_edits(rng, text, n_edits) for text in originals]
        for n_edits in (4, 22)
    )
    signatures = config.signatures(
        pa.array(originals + similar_texts + dissimilar_texts)
    ).to_pylist()
    signature_matrix = np.frombuffer(b"".join(signatures), "<u2").reshape(900, -1)
    original_indices = np.arange(300)
    assert (
        len(config.prune(signature_matrix, original_indices, original_indices + 300)[0])
        == 300
    )
    assert (
        len(config.prune(signature_matrix, original_indices, original_indices + 600)[0])
        == 0
    )


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    likelihood = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        likelihood[grid >= 0.8].sum() / likelihood.sum(), rel=1e-3
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.assign_similarity_classes(create_documents_df(spark, [])).isEmpty()


def test_corpus_classes_match_brute_force(spark, corpus_dir):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet")
    expected = compute_expected_classes(
        list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    )
    assert_same_rows(queries.near_duplicate_classes(spark, corpus_dir), expected)
