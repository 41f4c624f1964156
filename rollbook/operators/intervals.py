"""Point-in-interval range join whose cost scales with the size of its output.

An equi-join on the key with a range condition would compare every point with every interval of a
hot key. Instead, points are ranked within each key, so each interval covers a contiguous range of
ranks. An equi-join on key and rank then produces only matching rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.timeline import ChunkedWindow, sum_before
from rollbook.session import group_rows
from rollbook.sources.scratch import materialize


def join_points_to_intervals(
    intervals: DataFrame, points: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the `interval_id` and `point_id` of each pair with equal keys and `start <= at < end`.

    Each `interval_id` must be unique within its key, and times must be integers.
    """
    bounds = intervals.filter("start < end").selectExpr(
        *join_keys,
        "interval_id",
        "explode(array(start, end)) AS at",
        "false AS is_point",
    )
    events = union_all(
        [bounds, points.selectExpr(*join_keys, "point_id", "at", "true AS is_point")]
    )
    ranked = materialize(
        ChunkedWindow(
            events, join_keys, ["at", "is_point", "point_id", "interval_id"]
        ).scan(events, rank=sum_before("is_point"))
    )
    rank_ranges = (
        ranked.filter("NOT is_point")
        .groupBy(*join_keys, "interval_id")
        .agg(F.min("rank").alias("_first"), (F.max("rank") - 1).alias("_last"))
        .filter("_first <= _last")
    )
    # To avoid skew, split long ranges into chunks and repartition before exploding them into ranks.
    chunk_size = group_rows(points.sparkSession)
    chunks = rank_ranges.withColumn(
        "_first", expr(f"explode(sequence(_first, _last, {chunk_size}))")
    )
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    interval_ranks = chunks.repartition(
        num_partitions, *join_keys, "interval_id", "_first"
    ).selectExpr(
        *join_keys,
        "interval_id",
        f"explode(sequence(_first, least(_last, _first + {chunk_size - 1}))) AS rank",
    )
    ranked_points = ranked.filter("is_point").select(*join_keys, "rank", "point_id")
    return lookup_join(
        interval_ranks, ranked_points, [*join_keys, "rank"], "inner"
    ).select("interval_id", "point_id")
