"""Graph algorithms implemented as iterative joins over edges with `source` and `target` columns.

Each iteration is materialized to shared storage, so lineage stays short and losing an executor costs one iteration.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, inline

from wardlight.scaling.concurrency import run_concurrently
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import HotKeys, find_hot_keys, skew_join


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = (
        "array(struct(source, target), struct(target AS source, source AS target))"
    )
    return edges.select(inline(expr(both_directions)))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (source, target) pair connected by a directed path, including self-pairs.

    The maximum path length doubles with each iteration. Cycles are supported and null endpoints are ignored.
    """
    edges_with_self_loops = expr(
        "array(struct(source, target), struct(source, source AS target),"
        " struct(target AS source, target))"
    )
    paths = materialize(edges.select(inline(edges_with_self_loops)).dropna().distinct())
    previous_count, current_count = -1, paths.count()
    while current_count > previous_count:
        next_hops = paths.selectExpr("source AS target", "target AS beyond")
        extended_paths = skew_join(paths, next_hops, ["target"], "inner").selectExpr(
            "source", "beyond AS target"
        )
        paths = materialize(extended_paths.distinct())
        previous_count = current_count
        current_count = paths.count()
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where `root` is the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration roughly halves a chain.
    Neighbours are aggregated with `min` and joined back with salting, so no high-degree node lands in one task.
    """
    oriented_edges = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    edges = materialize(oriented_edges.distinct())
    while True:
        symmetric_edges = _symmetrize_edges(edges)
        converged, hot_keys = run_concurrently(
            edges.sparkSession,
            partial(_is_star_forest, symmetric_edges),
            partial(find_hot_keys, symmetric_edges, ["source"]),
        )
        if converged:
            return edges.selectExpr("source AS node", "target AS root")
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source").agg(F.min("target").alias("least"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("source", "target")
    joined = skew_join(edges, min_neighbours, ["target"], hot=hot_keys)
    return joined.select("source", coalesce("least", "target").alias("target"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _get_min_neighbours(edges), ["source"], hot=hot_keys)
    return joined.selectExpr(
        "if(target = least, source, target) AS source", "least AS target"
    ).distinct()


def _is_star_forest(ends: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1. `ends` holds each edge in both directions."""
    degrees = ends.groupBy("source").agg(
        count("*").alias("degree"), expr("bool_or(target < source) AS attached")
    )
    return degrees.filter("attached AND degree > 1").isEmpty()
