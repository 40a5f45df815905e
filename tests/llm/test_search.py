"""Tests comparing exact top-k and approximate nearest neighbour search against brute force."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples
from wardlight.llm import learned_index, queries, routing, top_k
from wardlight.llm.vectors import Block
from wardlight.specification import get_sql_specification

INVALID_EMBEDDINGS = [
    (901, None),
    (902, [1, None, 0]),
    (903, [math.nan, 1, 1]),
    (904, [1, -math.inf, 1]),
    (None, [1, 1, 1]),
]


def create_embeddings_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_top_k(rows, is_query, score_fn, sign, k):
    ranked = []
    for query_id, vector in rows:
        if is_query(query_id):
            candidates = sorted(
                (sign * score_fn(vector, v), i)
                for i, v in rows
                if i != query_id and len(v) == len(vector)
            )
            ranked += [
                (query_id, rank, i, sign * value)
                for rank, (value, i) in enumerate(candidates[:k], start=1)
            ]
    return ranked


def inner_product(first, second):
    return sum(
        math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(first, second)
    )


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return (
        rng.normal(0, 1, (20, 12))[rng.integers(20, size=count)]
        + rng.normal(0, 0.3, (count, 12))
    ).astype("f4")


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_top_k_matches_brute_force_with_ties_zeros_and_large_values(spark, block_rows):
    vectors = (np.random.default_rng(0).integers(-2, 3, (60, 3)) / 4).tolist()
    rows = [
        *enumerate(
            [
                [0, 0, 0],
                *vectors,
                [2.0**19, 1 / 1024, 0],
                [2.0**19, 3 / 1024, 0],
                [1.0],
                [-0.0001],
                [],
            ]
        )
    ]
    quantized_df = top_k.quantize(
        create_embeddings_df(spark, rows + rows[:5] + INVALID_EMBEDDINGS)
    )
    actual_df = top_k.find_top_inner_products(
        quantized_df, quantized_df.filter("id % 2 = 0"), k=5, block_rows=block_rows
    )
    assert_same_rows(
        actual_df, brute_force_top_k(rows, lambda i: i % 2 == 0, inner_product, -1, 5)
    )


@pytest.mark.parametrize("seed", range(30))
def test_early_termination_preserves_exact_top_k(seed):
    rng = np.random.default_rng(seed)
    count = rng.integers(1, 80)
    dim = rng.integers(1, 4)
    k = rng.integers(1, 12)
    block = Block(np.arange(count), rng.integers(-3, 4, (count, dim)).astype(float))
    top_k_by_query = {
        query_id: set(np.flatnonzero(mask))
        for finished_queries, top_k_masks, _ in top_k.find_top_k(block, block, k)
        for query_id, mask in zip(finished_queries.ids, top_k_masks)
    }
    for query_id, scores in enumerate(block.matrix @ block.matrix.T):
        assert top_k_by_query[query_id] == set(
            [i for i in np.argsort(-scores, kind="stable") if i != query_id][:k]
        )


def test_scan_terminates_early_on_correlated_dimensions():
    rng = np.random.default_rng(0)
    block = Block(
        np.arange(4000),
        np.floor(rng.exponential(1000, (4000, 1)) + rng.normal(0, 50, (4000, 6))),
    )
    query = Block(np.array([-1]), np.ones((1, 6)))
    assert [
        depth
        for finished_queries, _, depth in top_k.find_top_k(block, query, 10)
        if len(finished_queries.ids)
    ] == [63]


def test_top_k_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'"
        )
        expected = connection.sql(
            get_sql_specification(queries.top_inner_products)
        ).fetchall()
    assert_same_rows(queries.top_inner_products(spark, corpus_dir), expected)


def test_graph_partitioning_is_balanced_and_reduces_edge_cut():
    vectors = generate_clustered_vectors(1200).astype(float)
    targets = np.argsort((vectors**2).sum(axis=1) - 2 * vectors @ vectors.T, axis=1)[
        :, 1:11
    ].ravel()
    sources = np.repeat(np.arange(1200), 10)
    initial_labels, labels = (
        routing.partition_graph(vectors, sources[:n], targets[:n], 12)
        for n in (0, None)
    )
    assert 90 <= np.bincount(labels).min() and np.bincount(labels).max() <= 111
    assert (labels[sources] != labels[targets]).sum() < 0.8 * (
        initial_labels[sources] != initial_labels[targets]
    ).sum()


def test_few_probes_meet_recall_target_on_skewed_clusters(spark):
    vectors = generate_clustered_vectors(3000).tolist()
    rows = list(enumerate(vectors[:2000] + [vectors[0]] * 1000))
    df = create_embeddings_df(spark, rows)
    index = learned_index.build_index(df, sample_rows=1500)
    actual = collect_tuples(
        learned_index.find_nearest_neighbours(
            index, df.filter("vec_id % 25 = 0"), block_rows=300
        )
    )
    expected = brute_force_top_k(rows, lambda i: i % 25 == 0, math.dist, 1, 10)
    assert index.sizes.sum() == 3000 and index.probes <= len(index.sizes) / 4
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    assert all(
        score == pytest.approx(math.dist(rows[query_id][1], rows[i][1]), rel=1e-14)
        for query_id, _, i, score in actual
    )


def test_small_index_returns_all_candidates_and_excludes_invalid_vectors(spark):
    rows = [
        (0, [1, 0, 0]),
        (5, [0, 1, 0]),
        (3, [0, 1, 0]),
        (4, [1, 0, 0]),
        (7, [2.0**100, 0, 0]),
    ]
    df = create_embeddings_df(
        spark,
        [*rows, rows[1], (8, [0, 0, 0]), (9, []), (10, [1.0]), *INVALID_EMBEDDINGS],
    )
    expected = brute_force_top_k(rows, lambda _: True, math.dist, 1, 10)
    assert_same_rows(
        learned_index.find_nearest_neighbours(learned_index.build_index(df), df),
        expected,
    )
    assert_same_rows(learned_index.find_exact_neighbours(df, df), expected)


def test_returns_exact_neighbours_for_less_common_vector_dimensions(spark):
    dims = [12] * 300 + [1] * 25 + [3] * 25 + [20] * 3 + [7]
    rng = np.random.default_rng(5)
    rows = [
        (i, rng.normal(0, 1, dim).astype("f4").tolist()) for i, dim in enumerate(dims)
    ]
    index = learned_index.build_index(create_embeddings_df(spark, rows))
    query_df = create_embeddings_df(spark, [*rows[290:], (999, [1.0, 2.0])])
    actual_df = learned_index.find_nearest_neighbours(index, query_df, block_rows=16)
    assert_same_rows(
        actual_df.filter("query_id >= 300"),
        brute_force_top_k(rows, lambda i: i >= 300, math.dist, 1, 10),
    )
    assert index.rows.count() == len(rows) and len(index.sizes) > 3
    assert actual_df.filter("query_id < 300 AND vec_id < 300").count() == 100


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_both_searches_return_no_rows_without_candidates(spark, rows):
    df = create_embeddings_df(spark, rows)
    assert learned_index.find_nearest_neighbours(
        learned_index.build_index(df), df
    ).isEmpty()
    assert top_k.find_top_inner_products(*[top_k.quantize(df)] * 2).isEmpty()


def test_meets_recall_target_on_unclustered_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    actual = collect_tuples(queries.nearest_embeddings(spark, str(data_root / "sf0.1")))
    assert (
        compute_recall(
            actual, brute_force_top_k(rows, lambda i: i % 100 == 0, math.dist, 1, 10)
        )
        >= 0.9
    )
