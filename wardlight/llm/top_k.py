"""Exact top-k inner product search using the no-random-access (NRA) algorithm of Fagin, Lotem and Naor (2003).

Each block of rows is stored as one sorted list per dimension. A list is scanned in descending order
where the query component is positive and in ascending order where it is negative. The scanned values
give lower and upper bounds on each row's score. A query terminates as soon as no other row can enter
its top k, and exact scores are then computed for those k rows only.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, transform

from wardlight.llm.vectors import (
    BLOCK_ROWS,
    Block,
    select_top_k_per_query,
    assign_cells_by_dimension,
    select_valid_vectors,
    search_cells,
)
from wardlight.scaling.scratch import materialize

# Scan depths at which the bounds are checked, as fractions of the list length.
_SCAN_DEPTH_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 63 / 64, 1)
_INT64_LIMITS = np.iinfo(np.int64)


def quantize(
    rows: DataFrame,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize each component x to the integer floor(`scale` * x) and materialize (id, vector).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector in sort order.
    """
    quantized = transform("vector", lambda x: floor(x.cast("double") * scale))
    return materialize(
        select_valid_vectors(rows, id_column, vector_column).select(
            "id", quantized.alias("vector")
        )
    )


def find_top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
) -> DataFrame:
    """Return each query's top `k` rows by inner product, as (query_id, rank, id, score).

    Both inputs must come from `quantize`. Each query is compared with all rows of the same dimension
    except the one with its own id, and all are returned if there are fewer than `k`. Ties go to the
    smaller id. Scores are clamped to the int64 range. The result is empty if either input is empty.
    """
    candidates = search_cells(
        assign_cells_by_dimension(rows),
        assign_cells_by_dimension(queries),
        partial(_search_block, k),
        "long",
        block_rows,
    )
    return select_top_k_per_query(candidates, k, desc("score"), id_column)


class SortedListCursor:
    """A cursor that scans the sorted lists of all dimensions in lockstep, in descending order."""

    def __init__(self, matrix: np.ndarray):
        self._rows = np.argsort(-matrix, axis=0)
        self._values = np.take_along_axis(matrix, self._rows, axis=0)
        self._seen = np.zeros(matrix.shape, bool)
        self._depth = 0
        self.at_least = np.tile(self._values[-1], (len(matrix), 1))
        self.at_most = np.tile(self._values[0], (len(matrix), 1))

    def read_to(self, depth: int) -> None:
        """Advance to `depth`. Unread components are bounded by their list's minimum and the last value read."""
        indices = self._rows[self._depth : depth], np.arange(self._rows.shape[1])
        self._seen[indices] = True
        self.at_least[indices] = self._values[self._depth : depth]
        self.at_most = np.where(self._seen, self.at_least, self._values[depth - 1])
        self._depth = depth


def find_top_k(
    rows: Block, queries: Block, k: int
) -> Iterator[tuple[Block, np.ndarray, int]]:
    """Yield (finished queries, top-k row mask, scan depth) as queries terminate."""
    desc_cursor = SortedListCursor(rows.matrix)
    asc_cursor = SortedListCursor(-rows.matrix)
    for depth in sorted(
        {math.ceil(fraction * len(rows.ids)) for fraction in _SCAN_DEPTH_FRACTIONS}
    ):
        desc_cursor.read_to(depth)
        asc_cursor.read_to(depth)
        min_values = np.hstack([desc_cursor.at_least, asc_cursor.at_least])
        max_values = np.hstack([desc_cursor.at_most, asc_cursor.at_most])
        pending = []
        for batch in queries.parts():
            weights = np.maximum(np.hstack([batch.matrix, -batch.matrix]), 0)
            is_self = batch.ids[:, None] == rows.ids
            lower = weights @ min_values.T
            upper = weights @ max_values.T
            lower[is_self] = upper[is_self] = -np.inf
            # Rows are sorted by id, so ties at the k-th largest lower bound go to the smaller ids.
            cutoff = np.partition(lower, -min(k, len(rows.ids)), axis=1)[
                :, [-min(k, len(rows.ids))]
            ]
            eligible = np.flatnonzero((upper > cutoff).sum(axis=1) <= k)
            above_cutoff = lower[eligible] > cutoff[eligible]
            at_cutoff = lower[eligible] == cutoff[eligible]
            wins_tie = at_cutoff.cumsum(axis=1) - at_cutoff < k - above_cutoff.sum(
                axis=1, keepdims=True
            )
            top_k_mask = above_cutoff | at_cutoff & wins_tie
            can_enter_top_k = ~top_k_mask & (
                (upper[eligible] > cutoff[eligible])
                | (upper[eligible] == cutoff[eligible]) & wins_tie
            )
            is_final = ~can_enter_top_k.any(axis=1)
            finished = eligible[is_final]
            yield Block(batch.ids[finished], batch.matrix[finished]), top_k_mask[
                is_final
            ] & ~is_self[finished], depth
            pending.append([np.delete(column, finished, axis=0) for column in batch])
        queries = Block(*map(np.concatenate, zip(*pending)))
        if not len(queries.ids):
            return


def _search_block(
    k: int, rows: Block, queries: Block
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    # Doubles are fast and exact up to 2 ** 53. Fall back to Python integers for larger scores.
    max_abs = [
        np.abs(block.matrix.astype(float)).max(axis=0) for block in (rows, queries)
    ]
    dtype = float if max_abs[0] @ max_abs[1] < 2**52 else object
    rows, queries = (
        Block(block.ids, block.matrix.astype(dtype)) for block in (rows, queries)
    )
    for finished, top_k_mask, _ in find_top_k(rows, queries, k):
        query_indices, row_indices = np.nonzero(top_k_mask)
        scores = (finished.matrix[query_indices] * rows.matrix[row_indices]).sum(axis=1)
        yield finished.ids[query_indices], rows.ids[row_indices], np.clip(
            scores, _INT64_LIMITS.min, _INT64_LIMITS.max
        ).astype(np.int64)
