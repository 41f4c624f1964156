"""Query execution metrics."""

import time
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


class QueryMetrics(NamedTuple):
    seconds: float
    rows_read: int
    rows_returned: int


def measure_query(df: DataFrame) -> QueryMetrics:
    """Execute a query and return its metrics without collecting rows. It must not have run before.

    `rows_read` is the total output of the file scans. A plan reports a filter as pushed down even
    when file statistics prune nothing, so only this metric shows whether a layout skips data.
    """
    execution = df._jdf.queryExecution()
    start_time = time.perf_counter()
    rows_returned = execution.toRdd().count()
    seconds = time.perf_counter() - start_time
    return QueryMetrics(
        seconds, _count_scanned_rows(execution.executedPlan()), rows_returned
    )


def _count_scanned_rows(plan: JavaObject) -> int:
    leaves = plan.collectLeaves()
    total = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        node_type = leaf.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            total += _count_scanned_rows(leaf.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            total += _count_scanned_rows(leaf.plan())
        elif node_type == "FileSourceScanExec":
            total += leaf.metrics().apply("numOutputRows").value()
    return total
