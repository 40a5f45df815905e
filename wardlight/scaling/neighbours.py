"""Exact k-nearest-neighbour search for low-dimensional data, scaling linearly with the number of points.

1. Group points with identical coordinates into one *site*, so duplicates add no search cost.
2. Use nearby sites on a Z-order curve to give each site a search radius containing enough neighbours.
3. Search from each site on a grid whose cell size matches its search diameter. Large radii occur only
   in sparse regions, so even a densely populated cell is queried by few sites.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import skew_join

_CURVE_BITS = 60
# Subdivision depth of the finest grid, which also bounds the number of grid levels.
_MAX_HALVINGS = 40
_SMALL_SITE_COUNT = 1_000
# Pad the search radius so rounding errors cannot exclude a neighbour on the boundary.
_MARGIN = 1.000001


def nearest_neighbours(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Return each point's `k` nearest neighbours as id, neighbour_rank, neighbour_id and distance.

    `points` must have a unique `id` and a finite value per axis, and is read multiple times. Distances are
    Euclidean, and ties are broken by the smaller id.
    """
    point_sites = points.select("id", struct(*axes).alias("site"))
    id_window = Window.partitionBy("site").orderBy("id")
    # Among identical points, only the k + 1 smallest ids can be in any point's k nearest neighbours.
    sites = (
        point_sites.withColumn("turn", row_number().over(id_window))
        .filter(col("turn") <= k + 1)
        .groupBy("site")
        .agg(collect_list("id").alias("ids"))
    )
    sites = materialize(_with_search_radius(sites, points, axes, k))
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour_id"] != col("id")
    )
    return (
        skew_join(
            point_sites, _search_neighbours(sites, axes, k + 1), ["site"], "inner"
        )
        .select("id", posexplode(F.slice(neighbours, 1, k)).alias("position", "found"))
        .selectExpr(
            "id",
            "position + 1 AS neighbour_rank",
            "found.neighbour_id",
            "found.distance",
        )
    )


def _distance(a: Column, b: Column, axes: Sequence[str]) -> Column:
    deltas = [a[axis] - b[axis] for axis in axes]
    return sqrt(sum(delta * delta for delta in deltas))


def _with_search_radius(
    sites: DataFrame, points: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Add a search `radius` covering at least k other sites (or all, if fewer) and the matching grid `level`."""
    bounds = points.agg(*[struct(F.min(axis), F.max(axis)) for axis in axes]).first()
    lower_bounds = [low or 0.0 for low, _ in bounds]
    extent = max((high or 0.0) - (low or 0.0) for low, high in bounds) or 1.0

    bits_per_axis = _CURVE_BITS // len(axes)
    quantized_coords = [
        floor((col("site")[axis] - low) / extent * (2**bits_per_axis - 1))
        for axis, low in zip(axes, lower_bounds)
    ]
    z_order_expr = " + ".join(
        f"shiftleft(shiftright(steps[{axis}], {bit}) & 1, {bit * len(axes) + axis})"
        for axis in range(len(axes))
        for bit in range(bits_per_axis)
    )
    z_order_window = (
        Window.partitionBy("stretch")
        .orderBy("curve", "site")
        .rowsBetween(-2 * k, 2 * k)
    )
    distances = transform("around", lambda other: _distance(col("site"), other, axes))
    radius = coalesce(get(sort_array(distances), k), lit(extent * len(axes)))
    min_level = math.floor(math.log2(extent)) - _MAX_HALVINGS
    return (
        sites.withColumn("steps", array(*quantized_coords))
        .select("site", "ids", expr(z_order_expr).alias("curve"))
        .repartitionByRange("curve", "site")
        .withColumn("stretch", spark_partition_id())
        .withColumn("around", collect_list("site").over(z_order_window))
        .select("site", "ids", (radius * _MARGIN).alias("radius"))
        .withColumn(
            "level", greatest(ceil(log2(2 * col("radius"))), lit(min_level)).cast("int")
        )
    )


def _search_neighbours(
    sites: DataFrame, axes: Sequence[str], num_neighbours: int
) -> DataFrame:
    """Return a sorted `nearest` array of (distance, neighbour_id) per site, including the site's own points."""

    def get_cell_index(axis: str, offset: Column | int = 0) -> Column:
        return floor((col("site")[axis] + offset) / F.pow(2.0, "level"))

    cell_columns = {f"cell_{axis}": axis for axis in axes}
    level_counts = dict(sites.groupBy("level").count().collect())
    candidates = sites.select(
        "site",
        "ids",
        explode(lit(sorted(level_counts)).cast("array<int>")).alias("level"),
    ).withColumns({name: get_cell_index(axis) for name, axis in cell_columns.items()})

    queries = sites.drop("ids")
    radius = col("radius")
    for name, axis in cell_columns.items():
        queries = queries.withColumn(
            name,
            explode(
                sequence(get_cell_index(axis, -radius), get_cell_index(axis, radius))
            ),
        )

    # Levels used by few sites have few queried cells, so only shuffle the candidates in those cells.
    join_keys = ["level", *cell_columns]
    is_rare_level = col("level").isin(
        [level for level, n in level_counts.items() if n <= _SMALL_SITE_COUNT]
    )
    queried_cells = broadcast(
        queries.filter(is_rare_level)
        .select(*join_keys, lit(True).alias("searched"))
        .distinct()
    )
    candidates = (
        candidates.join(queried_cells, join_keys, "left")
        .filter(~is_rare_level | col("searched"))
        .drop("searched")
    )

    distance_window = Window.partitionBy("site").orderBy("distance", "neighbour_id")
    return (
        skew_join(
            candidates.withColumnRenamed("site", "other"), queries, join_keys, "inner"
        )
        .withColumn("distance", _distance(col("site"), col("other"), axes))
        .filter("distance <= radius")
        .select("site", "distance", explode("ids").alias("neighbour_id"))
        .withColumn("turn", row_number().over(distance_window))
        .filter(col("turn") <= num_neighbours)
        .groupBy("site")
        .agg(
            sort_array(collect_list(struct("distance", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
