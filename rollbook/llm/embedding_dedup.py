"""Near-duplicate embedding detection using multiprobe cross-polytope LSH and exact verification.

Vectors that share a bucket are compared in bounded-size tiles by double-precision cosine
similarity. Each tile emits per-vector link counts and a spanning forest rather than every pair. Two
optimizations keep the cost linear for large duplicate groups: identical vectors collapse into one
weighted point, and points within half the threshold angle of a common centroid form a clique by the
triangle inequality.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from rollbook.llm.arrays import to_list_array
from rollbook.llm.corpus import deduplicate_by_id
from rollbook.llm.cross_polytope import CrossPolytopeHash
from rollbook.llm.tasks import Batches, Columns, map_batches, map_groups
from rollbook.llm.tiles import assign_tiles
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize_to_parquet

_BUCKET_KEY = ["scope", "bucket"]
_VECTORS_PER_BATCH = 1024
_ROUNDING_MARGIN = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    hasher: CrossPolytopeHash = CrossPolytopeHash(),
    block_rows: int = 512,
) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least `threshold`.

    Expects columns `vec_id`, `embedding` and `label`. Returns one row per vector with `vec_id`,
    `n_links` (the number of linked vectors), `component_id` (the smallest id in its connected
    component) and `kept` (true for that id). Pairs below the threshold are never linked. The
    default hasher misses about one pair in 100,000 at 0.98; lower thresholds need more tables.

    A vector has no links if its label is null, or if it is null, empty or zero or has a null or
    non-finite element. Vectors of different dimensions aren't compared, and identical ones are
    linked. Rows with a null id are dropped, and duplicate ids resolve to the maximum row. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    vector = transform(
        col("embedding").cast("array<double>"), lambda value: value + 0.0
    )
    vectors = embeddings.select(
        col("vec_id").cast("long"), vector.alias("vector"), "label"
    )
    vectors = deduplicate_by_id(vectors)
    valid_vectors = vectors.filter(
        col("label").isNotNull()
        & forall("vector", lambda value: F.abs(value) < math.inf)
        & exists("vector", lambda value: value != 0)
    )
    distinct_vectors, _ = materialize_to_parquet(
        valid_vectors.groupBy("label", "vector").agg(
            F.min("vec_id").alias("id"), count("*").alias("weight")
        )
    )
    points, _ = materialize_to_parquet(_hash_vectors(distinct_vectors, hasher))
    linked = distinct_vectors.join(
        _link_similar_points(points, threshold, block_rows), "id"
    ).drop("id", "weight")
    linked = lookup_join(valid_vectors, linked, ["label", "vector"], "inner").drop(
        "label", "vector"
    )
    return (
        vectors.select("vec_id")
        .join(linked, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
            "vec_id = coalesce(component, vec_id) AS kept",
        )
    )


def _hash_vectors(vectors: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    """Compute each point's `unit` vector, LSH `buckets` and `scope` (label and dimension hash)."""

    def hash_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                block = batch.slice(start, _VECTORS_PER_BATCH)
                dimensions = pc.list_value_length(block["vector"])
                for dimension in dimensions.unique():
                    same_dim = block.filter(pc.equal(dimensions, dimension))
                    unit_vectors = _lists_to_matrix(same_dim["vector"])
                    unit_vectors = unit_vectors / abs(unit_vectors).max(
                        1, keepdims=True
                    )
                    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
                    yield *same_dim.columns[:-1], _matrix_to_lists(
                        unit_vectors
                    ), _matrix_to_lists(hasher.buckets(unit_vectors))

    scoped_vectors = vectors.select(
        "id", "weight", xxhash64("label", size("vector")), "vector"
    )
    schema = "id long, weight long, scope long, unit array<double>, buckets array<long>"
    return map_batches(scoped_vectors, hash_partition, schema)


def _link_similar_points(
    points: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each point's `id`, `n_links` (per vector it represents) and `component`."""
    entries = points.selectExpr("id", "scope", "explode(buckets) AS bucket")
    bucket_sizes = (
        entries.groupBy(*_BUCKET_KEY).agg(count("*").alias("size")).filter("size > 1")
    )
    members, _ = materialize_to_parquet(
        lookup_join(entries, bucket_sizes, _BUCKET_KEY, "inner")
    )
    groups = points.selectExpr("id", "id AS group", "weight AS group_weight")
    skewed_members = members.filter(col("size") > block_rows)
    if not skewed_members.isEmpty():
        cliques, _ = materialize_to_parquet(
            _find_cliques(skewed_members, points, threshold)
        )
        groups = groups.join(cliques, "id", "left_anti").union(cliques)

    tiled = assign_tiles(
        members.join(groups.select("id", "group"), "id"), _BUCKET_KEY, block_rows
    )
    links, _ = materialize_to_parquet(
        map_groups(
            lookup_join(tiled, points.drop("scope"), "id", "inner"),
            [*_BUCKET_KEY, "tile"],
            lambda batch, offsets: _compare_tiles(batch, offsets, threshold),
            "id long, links long, root long",
        )
    )
    links = links.union(groups.selectExpr("id", "group_weight - 1", "group"))
    components = connected_components(links.selectExpr("id AS a", "root AS b"))
    link_counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    link_counts = link_counts.join(components.toDF("id", "component"), "id", "left")
    return link_counts.withColumn("component", coalesce("component", "id"))


def _find_cliques(
    skewed_members: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Return `id`, `group` and `group_weight` for points near their largest bucket's centroid."""
    largest_buckets = skewed_members.groupBy("id").agg(
        F.max(struct("size", "bucket"))["bucket"].alias("bucket")
    )
    assigned = points.join(largest_buckets, "id").select(
        "id", "weight", "unit", *_BUCKET_KEY
    )
    means = assigned.select(*_BUCKET_KEY, posexplode("unit")).groupBy(
        *_BUCKET_KEY, "pos"
    )
    means = means.agg(avg("col").alias("mean")).groupBy(*_BUCKET_KEY)
    centroid = sort_array(collect_list(struct("pos", "mean")))["mean"]
    centroids, _ = materialize_to_parquet(means.agg(centroid.alias("centre")))

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    clique_members = lookup_join(assigned, centroids, _BUCKET_KEY, "inner").filter(
        dot("unit", "centre") > half_angle_cosine * sqrt(dot("centre", "centre"))
    )
    clique_members, _ = materialize_to_parquet(
        clique_members.select("id", "weight", *_BUCKET_KEY)
    )
    totals = clique_members.groupBy(*_BUCKET_KEY).agg(
        F.min("id").alias("group"), F.sum("weight").alias("total")
    )
    grouped = lookup_join(clique_members, totals, _BUCKET_KEY, "inner")
    return grouped.selectExpr("id", "group", "total AS group_weight")


def _compare_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, threshold: float
) -> Iterator[Columns]:
    """Yield each linked point's id, weighted link count and component root within each tile."""
    names = ("id", "weight", "group", "bucket", "left", "right", "unit", "buckets")
    columns = [batch[name].to_numpy(zero_copy_only=False) for name in names]
    results = []
    for start, end in itertools.pairwise(offsets):
        ids, weight, group, bucket, left, right, unit_vectors, buckets = (
            c[start:end] for c in columns
        )
        unit_vectors = np.stack(unit_vectors)
        linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
        compare_groups = np.less if left.all() else np.not_equal
        linked &= compare_groups.outer(group[left], group[right])
        if linked.any():
            linked &= ~_shares_lower_bucket(np.stack(buckets), bucket[0], left, right)
        if linked.any():
            src, dst = (
                np.flatnonzero(side)[indices]
                for side, indices in zip((left, right), linked.nonzero())
            )
            link_counts = np.bincount(src, weight[dst], len(ids)) + np.bincount(
                dst, weight[src], len(ids)
            )
            results.append(
                np.stack(
                    [
                        ids,
                        link_counts.astype(np.int64),
                        _find_component_roots(ids, src, dst),
                    ]
                )[:, link_counts > 0]
            )
    if results:
        yield list(np.hstack(results))


def _shares_lower_bucket(
    buckets: np.ndarray, current_bucket: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that share a lower bucket, so each counts only in its lowest shared bucket."""
    is_lower = buckets < current_bucket
    lower_buckets, bucket_indices = np.unique(buckets[is_lower], return_inverse=True)
    membership = np.zeros((len(buckets), len(lower_buckets)), bool)
    membership[is_lower.nonzero()[0], bucket_indices] = True
    membership = membership[:, np.bincount(bucket_indices) > 1].astype(np.float32)
    return membership[left] @ membership[right].T > 0


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's component, given edges between rows `src` and `dst`."""
    order = np.argsort(ids)
    rank = np.argsort(order)
    parent = np.arange(len(ids))
    src = rank[src]
    dst = rank[dst]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return ids[order[parent[rank]]]


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
