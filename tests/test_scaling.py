"""Test salted joins, sliced windows, graph algorithms and neighbour search against reference implementations."""

import math
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from wardlight.scaling.concurrency import parallel_map
from wardlight.scaling.graphs import connected_components, transitive_closure
from wardlight.scaling.neighbours import nearest_neighbours
from wardlight.scaling.ordering import AdjacentValue, RunningTotal, ordered_window
from wardlight.scaling.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from wardlight.scaling.skew import (
    BROADCAST_SETTING,
    find_hot_keys,
    skew_join,
    join_small_table,
)
from wardlight.session import session_settings


def get_max_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark):
    """Create skewed rows: a third are duplicates with one hot key, a third have null keys, the rest are uniform."""
    return spark.range(0, 3000, 1, 24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


@pytest.fixture
def labels(spark):
    return spark.range(250).selectExpr(
        "if(id < 2, 'hot', string(id)) AS key", "-id AS label"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(as_on_a_cluster, lopsided, labels, how):
    assert_same_rows(
        skew_join(lopsided, labels, ["key"], how), lopsided.join(labels, "key", how)
    )


def test_skew_join_distributes_hot_and_null_keys_across_partitions(
    as_on_a_cluster, lopsided, labels
):
    unique_labels = labels.dropDuplicates(["key"]).withColumn(
        "label", explode(array("label"))
    )
    assert (
        get_max_partition_fraction(lopsided.join(unique_labels, "key", "left")) > 1 / 3
    )
    assert (
        get_max_partition_fraction(skew_join(lopsided, unique_labels, ["key"])) < 1 / 4
    )


def test_skew_join_rejects_full_join_and_mismatched_key_types(
    as_on_a_cluster, lopsided, labels
):
    with pytest.raises(ValueError):
        skew_join(lopsided, labels, ["key"], "full")
    with pytest.raises(TypeError):
        skew_join(lopsided, labels.withColumn("key", col("label")), ["key"])


def test_hot_keys_are_detected_from_estimates_at_default_threshold(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key")
    assert len(find_hot_keys(df, ["key"]).slices) == 1


def test_keys_within_keep_whole_limit_are_never_hot(as_on_a_cluster, lopsided):
    assert len(find_hot_keys(lopsided, ["key"], keep_whole=999).slices) == 2
    assert not find_hot_keys(lopsided, ["key"], keep_whole=1000)


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, as_on_a_cluster, lopsided, labels
):
    for limit, expect_broadcast in (("100", False), ("100000", True)):
        with session_settings(spark, {BROADCAST_SETTING: limit}):
            assert (
                "Broadcast"
                in get_physical_plan(join_small_table(lopsided, labels, ["key"]))
            ) == expect_broadcast


def test_sliced_window_matches_standard_window(spark, as_on_a_cluster):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 70) END AS key",
        "nullif(id % 4, 0) AS day",
        "hash(id) AS tie",
        "id % 5 AS amount",
        "if(id % 2 = 0, NULL, id) AS note",
    )
    measures = {
        "number": RunningTotal(),
        "running": RunningTotal("amount"),
        "before": AdjacentValue("note"),
        "after": AdjacentValue("note", after=True),
    }
    window = Window.partitionBy("key").orderBy("day", "tie")
    window_functions = [row_number(), F.sum("amount"), lag("note"), lead("note")]
    sliced_df = ordered_window(df, ["key"], ["day", "tie"], measures)
    assert "_slice" in get_physical_plan(sliced_df)
    assert_same_rows(
        sliced_df,
        df.select("*", *[function.over(window) for function in window_functions]),
    )


def generate_random_edges(seed, nodes, count):
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)]


def compute_reachability(edges):
    reachable = {node: {node} for edge in edges for node in edge}
    while any(not reachable[b] <= reachable[a] for a, b in edges):
        for a, b in edges:
            reachable[a] |= reachable[b]
    return reachable


@pytest.mark.parametrize(
    "edges",
    [
        [(n, n + 1) for n in range(200)],
        [(50, n) for n in range(100)],
        generate_random_edges(seed=1, nodes=150, count=110),
    ],
    ids=["chain", "star", "random"],
)
def test_connected_components_are_labelled_by_minimum_node_id(
    spark, as_on_a_cluster, edges
):
    components = compute_reachability(edges + [(b, a) for a, b in edges])
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    edges_df = spark.createDataFrame([*edges, (1, None)], "source long, target long")
    assert_same_rows(connected_components(edges_df), expected)


def test_transitive_closure_finds_all_reachable_nodes_in_cyclic_graph(
    spark, as_on_a_cluster
):
    edges = generate_random_edges(seed=2, nodes=40, count=50)
    expected = [
        (node, target)
        for node, reachable in compute_reachability(edges).items()
        for target in reachable
    ]
    edges_df = spark.createDataFrame([*edges, (99, None)], "source long, target long")
    assert_same_rows(transitive_closure(edges_df), [*expected, (99, 99)])


def generate_skewed_points():
    rng = random.Random(3)
    random_points = [
        (rng.gauss(0, 1), rng.gauss(5, 0.01), rng.expovariate(1)) for _ in range(300)
    ]
    grid_points = [(float(x), float(y), -3.0) for x in range(5) for y in range(5)]
    return (
        random_points
        + grid_points
        + [(0.5, 5.0, 0.5)] * 150
        + [(1e4, -1e4, 0.0), (0.5 + 1e-15, 5.0, 0.5)]
    )


@pytest.mark.parametrize(
    "places",
    [
        generate_skewed_points(),
        [(1.0, 1.0, 1.0)] * 8,
        [(0.0, 0.0, 0.0), (1.0, 1.0, 1.0)],
        [(1.0, 2.0, 3.0)],
        [],
    ],
    ids=["scattered", "all equal", "two", "one", "none"],
)
def test_nearest_neighbours_match_brute_force_search(spark, as_on_a_cluster, places):
    points = {f"n{index:03d}": coords for index, coords in enumerate(places)}
    expected = []
    for point_id, point in points.items():
        neighbours = sorted(
            (
                math.sqrt(sum((a - b) * (a - b) for a, b in zip(point, other_point))),
                other_id,
            )
            for other_id, other_point in points.items()
            if other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, dist)
            for rank, (dist, other_id) in enumerate(neighbours[:5], start=1)
        ]
    rows = [(point_id, *coords) for point_id, coords in points.items()]
    points_df = spark.createDataFrame(rows, "id string, x double, y double, z double")
    assert_same_rows(nearest_neighbours(points_df, ["x", "y", "z"], 5), expected)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert sorted(collect_tuples(materialized_df)) == [(0,), (1,), (2,)]


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_files = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        scoped_files = parallel_map(
            spark, lambda n: get_input_paths(materialize(spark.range(n))), [3]
        )[3]
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in outer_files)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_map_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        parallel_map(
            spark, lambda n: completed.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(completed) == [3, 6]
