"""Self-join of texts on the Jaccard similarity of their word shingles.

Identical texts are deduplicated into one node. Nodes that match on a MinHash band share an LSH bucket
and form candidate pairs. Pairs that pass Bayesian pruning are verified with exact Jaccard similarity.

Candidate pairs are never shuffled. Each node is assigned to its largest bucket (its primary bucket)
and replicated to any larger primary buckets of its candidates, so every pair is compared in exactly
one bucket. Oversized buckets are split into tiles of bounded size. Nodes near such a bucket's centroid
form a clique, whose links are counted without pairwise comparison. This keeps the cost linear for
very large groups of near-duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from wardlight.functions.frames import union_by_name
from wardlight.llm.batches import map_groups, apply_text_udf, sanitize_text
from wardlight.llm.shingles import VALUE_BYTES, SimilarityConfig
from wardlight.scaling.graphs import connected_components
from wardlight.scaling.scratch import materialize
from wardlight.scaling.skew import find_hot_keys, skew_join

TEXTS_PER_TILE = 512

# Each side of a tile is also limited to roughly `tile_texts` times this many bytes.
_BYTES_PER_TEXT = 4096

_TileReducer = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch
]


@dataclass(frozen=True)
class _Corpus:
    """A sketched corpus. `texts` and `members` have one row per document, `nodes` one per distinct text."""

    texts: DataFrame
    members: DataFrame
    nodes: DataFrame


def assign_similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TEXTS_PER_TILE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster similar texts, returning one (id, class_id, n_links) row per input row.

    `n_links` counts the other rows that meet the similarity threshold, including identical texts and
    duplicate rows. `class_id` is the minimum id in the connected component, and is null only if all
    its ids are null. Null or blank texts are never linked to another id. Other columns are dropped.
    """
    corpus = _sketch_corpus(docs, similarity, id_column, text_column)
    classes = materialize(_compute_classes(corpus, similarity, tile_texts))
    return skew_join(corpus.members, classes, ["digest"]).select(
        col("id").alias(id_column),
        coalesce("class_id", "id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TEXTS_PER_TILE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one (id, other_id, jaccard) row per pair of distinct texts that meets the threshold.

    Identical texts are represented by their minimum id, and each pair lists the smaller id first. Use
    `assign_similarity_classes` when near-duplicate groups are too large to enumerate their pairs.
    """

    def build_pairs(
        tile: pa.RecordBatch, first: np.ndarray, second: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "a": tile["id"].take(first),
                "b": tile["id"].take(second),
                "jaccard": scores,
            }
        )

    id_type = docs.schema[id_column].dataType.simpleString()
    assignments = _assign_candidate_buckets(
        _sketch_corpus(docs, similarity, id_column, text_column), similarity
    )
    pairs = _compare_tiles(
        assignments,
        similarity,
        tile_texts,
        build_pairs,
        f"a {id_type}, b {id_type}, jaccard double",
    )
    ids = array_sort(array("a", "b"))
    return pairs.select(
        ids[0].alias(id_column), ids[1].alias(f"other_{id_column}"), "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TEXTS_PER_TILE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id per class from `assign_similarity_classes`, preserving all columns."""
    classes = _compute_classes(
        _sketch_corpus(docs, similarity, id_column, text_column), similarity, tile_texts
    )
    ids = col(id_column)
    keyed_docs = docs.select(
        _content_digest(id_column, text_column).alias("digest"),
        struct(ids.isNull(), ids).alias("precedence"),
        struct("*").alias("row"),
    )
    distinct_docs = keyed_docs.groupBy("digest").agg(
        min_by("row", "precedence").alias("row")
    )
    return distinct_docs.join(
        classes.filter("digest != leader"), "digest", "left_anti"
    ).select("row.*")


def _content_digest(id_column: str, text_column: str) -> Column:
    """Return the exact deduplication key: a hash of the text, or of the id if the text is blank."""
    text = sanitize_text(text_column)
    id_hash = md5(to_json(struct(id_column)))
    return unhex(when(text.rlike(r"(?U)\S"), sha2(text, 256)).otherwise(id_hash))


def _sketch_corpus(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> _Corpus:
    digest = _content_digest(id_column, text_column).alias("digest")
    sketches = materialize(
        docs.select(
            col(id_column).alias("id"),
            digest,
            octet_length(text_column).alias("bytes"),
            apply_text_udf(similarity.signatures, "binary", text_column).alias(
                "signature"
            ),
        )
    )
    nodes = sketches.groupBy("digest", "signature").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
    )
    return _Corpus(
        texts=docs.select(digest, sanitize_text(text_column).alias("text")),
        members=sketches.select("id", "digest"),
        nodes=materialize(nodes.withColumn("node", monotonically_increasing_id())),
    )


def _assign_candidate_buckets(
    corpus: _Corpus, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node and its text once per assigned bucket (`host`). `resident` marks its primary bucket."""
    nodes = corpus.nodes
    band_bytes = similarity.band_width * VALUE_BYTES
    bucket_keys = [
        xxhash64(lit(i), substring("signature", i * band_bytes + 1, band_bytes))
        for i in range(similarity.bands)
    ]
    bands = nodes.filter("signature IS NOT NULL").select(
        "node", explode(array(*bucket_keys)).alias("bucket")
    )
    hot_keys = find_hot_keys(bands, ["bucket"])
    shared_buckets = materialize(bands.groupBy("bucket").count().filter("count > 1"))
    primary_bucket = F.max(struct("count", "bucket")).over(Window.partitionBy("node"))
    members = materialize(
        skew_join(bands, shared_buckets, ["bucket"], "inner", hot_keys).select(
            "node", "bucket", primary_bucket.alias("home")
        )
    )
    target_buckets = members.select("bucket", col("home").alias("host")).distinct()
    node_targets = skew_join(
        members, target_buckets, ["bucket"], "inner", hot_keys
    ).filter("host >= home")
    assignments = node_targets.selectExpr(
        "node", "host.bucket AS host", "host = home AS resident", "false AS in_clique"
    )
    texts = corpus.texts.dropDuplicates(["digest"])
    return materialize(assignments.distinct().join(nodes, "node").join(texts, "digest"))


def _num_slices(tile_texts: int, predicate: str = "true") -> Column:
    """Return the number of slices (tile sides) needed for a group's rows that match `predicate`."""
    row_count = expr(f"count_if({predicate})")
    total_bytes = expr(f"sum(if({predicate}, bytes, 0))")
    return least(
        ceil(greatest(row_count, total_bytes / _BYTES_PER_TEXT) / tile_texts), row_count
    )


def _with_cliques(
    assignments: DataFrame, similarity: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Set `in_clique` for nodes in an oversized bucket that are near the centroid of its first slice."""
    oversized_buckets = materialize(
        assignments.groupBy("host")
        .agg(_num_slices(tile_texts).alias("slices"))
        .filter("slices > 1")
    )
    if oversized_buckets.isEmpty():
        return assignments

    def compute_centroid(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield rows[:1].select(["host", "slices"]).append_column(
            "centre", [similarity.centre(rows["text"])]
        )

    def find_clique_members(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = rows.filter(rows["centre"].is_null())
        for centroid in rows["centre"].drop_null().to_pylist() if len(texts) else []:
            yield texts.select(["host", "node"]).filter(
                similarity.is_near(texts["text"], centroid)
            )

    members = skew_join(assignments, oversized_buckets, ["host"], "inner").selectExpr(
        "host", "slices", "pmod(xxhash64(digest), slices) AS slice", "node", "text"
    )
    centroids = map_groups(
        members.filter("slice = 0"),
        ["host"],
        compute_centroid,
        "host long, slices long, centre binary",
    )
    centroids = centroids.withColumn("slice", expr("explode(sequence(0, slices - 1))"))
    clique_members = materialize(
        map_groups(
            union_by_name([members, centroids]),
            ["host", "slice"],
            find_clique_members,
            "host long, node long",
        )
    )
    flagged = assignments.drop("in_clique").join(
        clique_members.withColumn("in_clique", lit(True)), ["host", "node"], "left"
    )
    return materialize(flagged.fillna({"in_clique": False}))


def _compare_tiles(
    assignments: DataFrame,
    similarity: SimilarityConfig,
    tile_texts: int,
    reducer: _TileReducer,
    schema: str,
) -> DataFrame:
    """Find each tile's links and apply `reducer` to them. Every non-clique link is in exactly one tile."""
    slice_counts = assignments.groupBy("host").agg(
        _num_slices(tile_texts, "NOT in_clique").alias("loose"),
        _num_slices(tile_texts, "in_clique").alias("tight"),
    )
    # Clique slices (`tight`) are numbered after non-clique slices (`loose`) and compared only with those.
    slice_expr = "if(in_clique, loose + pmod(xxhash64(digest), tight), pmod(xxhash64(digest), loose)) AS own"
    tile_rows = (
        skew_join(
            assignments,
            materialize(slice_counts.filter("loose > 1 OR tight > 0")),
            ["host"],
        )
        .fillna({"loose": 1, "tight": 0})
        .filter("loose > 0")
        .selectExpr(
            "*",
            slice_expr,
            "explode(sequence(0, if(in_clique, loose, loose + tight) - 1)) AS other",
        )
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .select(
            "host",
            "low",
            "high",
            "own",
            "resident",
            "node",
            "id",
            "copies",
            "signature",
            "text",
        )
    )

    def compare_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tile = tile.sort_by("own")
        slice_ids = tile["own"].to_numpy()
        is_primary = tile["resident"].to_numpy(zero_copy_only=False)
        tile_mask = np.outer(
            slice_ids == tile["low"][0].as_py(), slice_ids == tile["high"][0].as_py()
        )
        eligible = np.triu(tile_mask & (is_primary[:, None] | is_primary), 1)
        first, second, scores = similarity.links(
            tile["text"], tile["signature"], eligible
        )
        if len(first):
            yield reducer(tile, first, second, scores)

    return map_groups(tile_rows, ["host", "low", "high"], compare_tile, schema)


def _summarize_tile_links(
    tile: pa.RecordBatch, first: np.ndarray, second: np.ndarray, _: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's count of linked rows and minimum reachable node within the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sources = np.concatenate([first, second])
    targets = np.concatenate([second, first])
    link_counts = np.bincount(sources, copies[targets], len(nodes)).astype(np.int64)
    roots = nodes.copy()
    while (roots[first] != roots[second]).any():
        np.minimum.at(roots, sources, roots[targets])
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _summarize_clique_links(assignments: DataFrame) -> DataFrame:
    """Compute the equivalent of `_summarize_tile_links` for pairs within cliques.

    Pairs of replicated (non-`resident`) nodes are excluded because another bucket handles them.
    """
    members = assignments.filter("in_clique").select(
        "host", "resident", "node", "copies"
    )
    cliques = members.groupBy("host").agg(
        F.min("node").alias("root"),
        F.sum("copies").alias("rows"),
        expr("sum(if(resident, copies, 0)) AS at_home"),
    )
    links_expr = "if(resident, rows - copies, at_home) AS links"
    return skew_join(members, materialize(cliques), ["host"]).selectExpr(
        "node", "root", links_expr
    )


def _compute_classes(
    corpus: _Corpus, similarity: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Return (digest, class_id, leader, n_links) for each linked text.

    `leader` is the digest of the class's representative, the text with the minimum id.
    """
    assignments = _with_cliques(
        _assign_candidate_buckets(corpus, similarity), similarity, tile_texts
    )
    tile_links = _compare_tiles(
        assignments,
        similarity,
        tile_texts,
        _summarize_tile_links,
        "node long, root long, links long",
    )
    all_links = materialize(
        tile_links.unionByName(_summarize_clique_links(assignments))
    )
    roots = connected_components(
        all_links.selectExpr("node AS source", "root AS target")
    )
    linked_texts = materialize(
        corpus.nodes.join(
            all_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "id",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = linked_texts.groupBy("root").agg(
        F.min("id").alias("class_id"),
        expr("min_by(digest, struct(id IS NULL, id, digest)) AS leader"),
    )
    return skew_join(linked_texts, materialize(representatives), ["root"]).select(
        "digest", "class_id", "leader", "n_links"
    )
