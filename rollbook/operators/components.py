"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node takes the label with the lowest hash among itself and its neighbours.
This merges a constant fraction of the nodes regardless of graph shape, so the iteration count is
logarithmic in the graph's size and does not depend on its diameter. An iteration is one
aggregation and two lookup joins, so high-degree nodes are not a bottleneck.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, xxhash64

from rollbook.operators import kernels
from rollbook.operators.joins import lookup_join
from rollbook.session import group_rows
from rollbook.sources.scratch import materialize_to_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the (`a`, `b`) edges with the lowest node in its `component`.

    Nodes with no edge to another node are omitted.
    """
    max_group_rows = group_rows(edges_df.sparkSession)
    contractions = []
    edges_df, edge_count = materialize_to_parquet(_normalize_edges(edges_df))
    for seed in itertools.count():
        if edge_count <= max_group_rows:
            break
        targets_df, _ = materialize_to_parquet(_find_merge_targets(edges_df, seed))
        contractions.append(targets_df)
        for endpoint in ("a", "b"):
            edges_df = lookup_join(
                edges_df, targets_df.toDF(endpoint, "target"), endpoint, "inner"
            )
            edges_df = edges_df.withColumn(endpoint, col("target")).drop("target")
        edges_df, edge_count = materialize_to_parquet(_normalize_edges(edges_df))

    # The count above guarantees that the remaining edges fit in a single task.
    schema = edges_df.toDF("node", "component").schema
    labels_df = kernels.run_per_group(
        edges_df.withColumn("group", lit(0)), [], kernels.label_components, schema
    )
    labels_df, _ = materialize_to_parquet(labels_df)
    for targets_df in reversed(contractions):
        expanded_df = lookup_join(
            targets_df, labels_df.toDF("target", "component"), "target"
        )
        labels_df, _ = materialize_to_parquet(
            expanded_df.selectExpr("node", "coalesce(component, target) AS component")
        )
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its `target`, the lowest node with the same minimum-hash neighbour."""
    neighbours_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    min_hash_neighbour = min_by("neighbour", xxhash64("neighbour", lit(seed)))
    choices_df = neighbours_df.groupBy("node").agg(min_hash_neighbour.alias("choice"))
    targets_df = choices_df.groupBy("choice").agg(F.min("node").alias("target"))
    return lookup_join(choices_df, targets_df, "choice", "inner").select(
        "node", "target"
    )
