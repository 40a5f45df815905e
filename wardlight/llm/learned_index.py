"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

A router trained on a sample assigns each row to a cell. Each query probes its most likely cells,
whose rows are ranked by exact distance. The number of probes needed for a given recall depends on
the data, so it is calibrated against brute-force search when the index is built.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    broadcast,
    col,
    explode,
    lit,
    size,
)

from wardlight.llm.batches import to_list_array, sizes_to_offsets, broadcast_model
from wardlight.llm.routing import Router, train_router
from wardlight.llm.samples import hash_sample
from wardlight.llm.vectors import (
    BLOCK_ROWS,
    Block,
    as_matrix,
    select_top_k_per_query,
    assign_cells_by_dimension,
    count_rows_per_cell,
    select_valid_vectors,
    search_cells,
)
from wardlight.scaling.scratch import materialize

_GRAPH_BLOCK_ROWS = 4096
_MIN_SAMPLE_ROWS_PER_CELL = 32


@dataclass(frozen=True)
class LearnedIndex:
    """Indexed rows as (cell, id, vector), with the `recall` measured when probing `probes` cells.

    `sizes` holds the row count of each learned cell. Every other vector dimension gets one extra
    cell, numbered after the learned ones.
    """

    rows: DataFrame
    router: Router | None
    sizes: np.ndarray
    probes: int
    recall: float


def build_index(
    rows: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    sample_rows: int = 16_384,
    trial_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> LearnedIndex:
    """Train a router on a hash-based sample of at most `sample_rows` rows, then index all rows.

    Up to `trial_queries` rows are searched by brute force to find the fewest probes that reach
    `target_recall` on their `k` nearest neighbours. Rows are skipped if the id or vector is null, or
    the vector is zero or has a null or non-finite component. Cells are learned for the most common
    dimension; other dimensions use exact search. Rows are deduplicated by id, keeping the minimum
    vector. Empty input produces an empty index.
    """
    spark = rows.sparkSession
    vectors_df = assign_cells_by_dimension(
        materialize(select_valid_vectors(rows, id_column, vector_column, nonzero=True))
    )
    count, dimension = max(
        (
            (count, dimension)
            for dimension, count in count_rows_per_cell(vectors_df).items()
        ),
        default=(0, 0),
    )
    if not count:
        return LearnedIndex(vectors_df, None, np.zeros(0), 0, 1.0)
    vectors_df, other_dims_df = vectors_df.filter(
        col("cell") == dimension
    ), vectors_df.filter(col("cell") != dimension)

    sample_df = materialize(hash_sample(vectors_df, sample_rows, "id", lit("sample")))
    nodes = Block.of(sample_df.toArrow())
    edges = _search_nearest(sample_df, sample_df, k, _GRAPH_BLOCK_ROWS).toArrow()
    sources, targets = (
        np.searchsorted(nodes.ids, edges[column].to_numpy())
        for column in ("query_id", "id")
    )
    num_cells = max(
        min(math.isqrt(count) // 2, len(nodes.ids) // _MIN_SAMPLE_ROWS_PER_CELL), 1
    )
    router = train_router(nodes.matrix, sources, targets, num_cells)

    broadcast_router = broadcast_model(spark, router)

    def predict_cell(batch: pa.Array) -> pa.Array:
        return pa.array(broadcast_router.value.rank_cells(as_matrix(batch))[:, 0])

    indexed_df = materialize(
        vectors_df.withColumn("cell", arrow_udf(predict_cell, "int")("vector"))
    )
    cell_sizes = count_rows_per_cell(indexed_df)
    trial_queries_df = materialize(
        hash_sample(vectors_df, trial_queries, "id", lit("trial"))
    )
    recalls = _recall_by_probes(
        indexed_df,
        router,
        trial_queries_df,
        _search_nearest(vectors_df, trial_queries_df, k, BLOCK_ROWS),
    )
    num_probes = min(int(np.searchsorted(recalls, target_recall)) + 1, num_cells)
    combined_df = indexed_df.unionByName(
        _assign_exact_search_cells(other_dims_df, num_cells)
    )
    return LearnedIndex(
        combined_df,
        router,
        np.array([cell_sizes.get(i, 0) for i in range(num_cells)]),
        num_probes,
        recalls[num_probes - 1],
    )


def find_nearest_neighbours(
    index: LearnedIndex,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as (query_id, rank, id, score).

    Scores are exact distances. The row with the query's own id is excluded, and ties go to the smaller
    id. Additional cells are probed until there are `k` candidates, so a query gets fewer results only
    if the index has no more vectors of its dimension. Queries that fail the validation used for
    indexing return no rows. Other columns are dropped.
    """
    valid_df = select_valid_vectors(queries, id_column, vector_column, nonzero=True)
    if index.router is None:
        return _search_nearest(
            index.rows, assign_cells_by_dimension(valid_df), k, block_rows, id_column
        )
    broadcast_router = broadcast_model(queries.sparkSession, index.router)
    cell_sizes = index.sizes
    num_probes = index.probes

    def select_probe_cells(batch: pa.Array) -> pa.Array:
        ranked_cells = broadcast_router.value.rank_cells(as_matrix(batch))
        probe_mask = (np.arange(len(cell_sizes)) < num_probes) | (
            cell_sizes[ranked_cells].cumsum(axis=1) - cell_sizes[ranked_cells] <= k
        )
        return to_list_array(
            ranked_cells[probe_mask], sizes_to_offsets(probe_mask.sum(axis=1))
        )

    is_routed = size("vector") == len(index.router.centre)
    routed_df = valid_df.filter(is_routed).withColumn(
        "cells", arrow_udf(select_probe_cells, "array<int>")("vector")
    )
    other_dims_df = (
        _assign_exact_search_cells(valid_df.filter(~is_routed), len(cell_sizes))
        .withColumn("cells", array("cell"))
        .drop("cell")
    )
    probes_df = materialize(routed_df.unionByName(other_dims_df)).select(
        explode("cells").alias("cell"), "id", "vector"
    )
    return _search_nearest(index.rows, probes_df, k, block_rows, id_column)


def find_exact_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the result of `find_nearest_neighbours` at full recall, using blockwise brute-force search."""
    input_dfs = (
        assign_cells_by_dimension(
            select_valid_vectors(df, id_column, vector_column, nonzero=True)
        )
        for df in (rows, queries)
    )
    return _search_nearest(*input_dfs, k, BLOCK_ROWS, id_column)


def _assign_exact_search_cells(
    vectors_df: DataFrame, num_learned_cells: int
) -> DataFrame:
    """Assign vectors to one cell per dimension, numbered after the learned cells."""
    return vectors_df.withColumn("cell", size("vector") + num_learned_cells)


def _recall_by_probes(
    indexed_df: DataFrame,
    router: Router,
    trial_queries_df: DataFrame,
    ground_truth_df: DataFrame,
) -> np.ndarray:
    """Compute the trial queries' recall when probing their top 1, 2, ... cells."""
    queries = Block.of(trial_queries_df.toArrow())
    # Safe to broadcast: the ground truth has at most k rows per trial query.
    neighbours = (
        indexed_df.join(broadcast(ground_truth_df), "id")
        .select("query_id", "cell")
        .toArrow()
    )
    ranked_cells = router.rank_cells(queries.matrix)[
        np.searchsorted(queries.ids, neighbours["query_id"].to_numpy())
    ]
    cumulative_hits = (
        (ranked_cells == neighbours["cell"].to_numpy()[:, None]).sum(axis=0).cumsum()
    )
    return (
        cumulative_hits / len(neighbours)
        if len(neighbours)
        else np.ones(len(cumulative_hits))
    )


def _search_nearest(
    rows: DataFrame, queries: DataFrame, k: int, block_rows: int, id_column: str = "id"
) -> DataFrame:
    candidates_df = search_cells(
        rows, queries, partial(_search_block, k), "double", block_rows
    )
    return select_top_k_per_query(candidates_df, k, asc("score"), id_column)


def _search_block(
    k: int, rows: Block, queries: Block
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Select candidates by matrix product, allowing for rounding error, then rerank by exact distance."""
    squared_norms = np.einsum("ij,ij->i", rows.matrix, rows.matrix, dtype=float)
    kth = min(k, len(rows.ids) - 1)
    for query_batch in queries.parts():
        approx_scores = squared_norms - 2.0 * query_batch.matrix @ rows.matrix.T
        thresholds = np.partition(approx_scores, kth, axis=1)[:, kth]
        thresholds += 1e-10 * (
            np.abs(thresholds)
            + np.einsum("ij,ij->i", query_batch.matrix, query_batch.matrix, dtype=float)
        )
        ids, scores = [], []
        for query_id, vector, is_candidate in zip(
            query_batch.ids, query_batch.matrix, ~(approx_scores > thresholds[:, None])
        ):
            candidates = np.flatnonzero(is_candidate & (rows.ids != query_id))
            distances = np.sqrt(((rows.matrix[candidates] - vector) ** 2).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            ids.append(rows.ids[candidates[top_k]])
            scores.append(distances[top_k])
        yield np.repeat(
            query_batch.ids, [len(neighbour_ids) for neighbour_ids in ids]
        ), np.concatenate(ids), np.concatenate(scores)
