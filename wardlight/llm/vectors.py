"""Shared vector search helpers: input validation, bounded row and query blocks, and the top-k merge."""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from wardlight.llm.batches import map_groups

BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 256


class Block(NamedTuple):
    """Ids in ascending order, with their vectors as the rows of a matrix."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> "Block":
        rows = pa.table(rows).sort_by("id")
        return cls(rows["id"].to_numpy(), as_matrix(rows["vector"].combine_chunks()))

    def parts(self) -> Iterator["Block"]:
        """Yield batches of up to `_QUERY_BATCH_SIZE` rows to keep the score matrix against a full block small."""
        for start in range(0, len(self.ids), _QUERY_BATCH_SIZE):
            yield Block(*(column[start : start + _QUERY_BATCH_SIZE] for column in self))


# Takes a row block and a query block, and yields the (query_id, id, score) columns of the best matches.
BlockSearch = Callable[
    [Block, Block], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to matrix rows, upcasting floats to double precision."""
    values = vectors.flatten().to_numpy()
    return (values.astype(float) if values.dtype.kind == "f" else values).reshape(
        len(vectors), -1
    )


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, nonzero: bool = False
) -> DataFrame:
    """Return one (id, vector) row per non-null id with a finite vector; duplicate ids keep the minimum vector."""
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_valid = col("id").isNotNull() & forall(
        "vector", lambda x: F.abs(x.cast("double")) < math.inf
    )
    if nonzero:
        is_valid &= exists("vector", lambda x: x != 0)
    return vectors.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def assign_cells_by_dimension(vectors: DataFrame) -> DataFrame:
    """Assign vectors to cells by dimension, so each query is compared with all vectors of the same length."""
    return vectors.withColumn("cell", F.size("vector"))


def count_rows_per_cell(df: DataFrame) -> dict[int, int]:
    """Return the number of rows in each cell."""
    return dict(df.groupBy("cell").count().collect())


def search_cells(
    vectors: DataFrame,
    queries: DataFrame,
    search: BlockSearch,
    score_type: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run each cell's queries against its vectors. Both inputs have the columns (cell, id, vector).

    Both sides are hash-partitioned into blocks of about `block_rows`, and a task gets one block of each.
    Neither a skewed cell nor a large query set is ever broadcast or loaded in full.
    """
    n_row_blocks, n_query_blocks = (
        _num_blocks(count_rows_per_cell(df), block_rows) for df in (vectors, queries)
    )

    def replicate_to_tiles(
        df: DataFrame, is_query: bool, n_blocks: Column, n_other_blocks: Column
    ) -> DataFrame:
        block_ids = [
            pmod(xxhash64("id"), n_blocks),
            explode(sequence(lit(0).cast("long"), n_other_blocks - 1)),
        ]
        row_block, query_block = block_ids[::-1] if is_query else block_ids
        return df.filter(n_other_blocks > 0).select(
            "cell",
            row_block.alias("row_block"),
            query_block.alias("query_block"),
            "id",
            "vector",
            lit(is_query).alias("is_query"),
        )

    def search_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.any() and not is_query.all():
            for columns in search(
                Block.of(tile.filter(~is_query)), Block.of(tile.filter(is_query))
            ):
                yield pa.record_batch(list(columns), ["query_id", "id", "score"])

    tiles = replicate_to_tiles(
        vectors, False, n_row_blocks, n_query_blocks
    ).unionByName(replicate_to_tiles(queries, True, n_query_blocks, n_row_blocks))
    return map_groups(
        tiles,
        ["cell", "row_block", "query_block"],
        search_tile,
        f"query_id long, id long, score {score_type}",
    )


def select_top_k_per_query(
    candidates: DataFrame, k: int, order_by: Column, id_column: str
) -> DataFrame:
    """Return the top `k` rows per query, breaking ties by lowest id. Each task prunes locally before the shuffle."""
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(order_by, "id"))
        .alias("rank")
    )
    return candidates.select(
        "query_id", rank, col("id").alias(id_column), "score"
    ).filter(col("rank") <= k)


def _num_blocks(cell_sizes: Mapping[int, int], block_rows: int) -> Column:
    map_entries = "".join(
        f", {cell}, {math.ceil(size / block_rows)}" for cell, size in cell_sizes.items()
    )
    return expr(f"coalesce(try_element_at(map(-1, 0{map_entries}), cell), 0)")
