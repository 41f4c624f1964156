"""Three sequential Python kernels, each run over one group of checked size.

They handle logic in which each step depends on the previous one. Spark first resolves what it can
with joins and splits the remaining rows into independent groups.
"""

import itertools
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterable[dict[str, Any]]

_OUTPUT_BATCH_ROWS = 10_000

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_per_group(
    rows: DataFrame,
    order: Sequence[str],
    kernel: Callable[[Rows], Rows],
    schema: StructType,
) -> DataFrame:
    """Apply `kernel` to the rows of each `group`, sorted by `order`.

    Groups are streamed through shared Arrow batches, which scales to millions of small groups.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        groups = itertools.groupby(input_rows, itemgetter("group"))
        output_rows = (row for _, group in groups for row in kernel(group))
        while batch := list(itertools.islice(output_rows, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return (
        rows.repartition("group")
        .sortWithinPartitions("group", *order)
        .mapInArrow(process_partition, schema)
    )


def label_components(edges: Rows) -> Rows:
    """Run union-find on edges (`a`, `b`); yield each `node` with its component's smallest node."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted((find_root(edge["a"]), find_root(edge["b"])))
        parent[max_root] = min_root
    for node in parent:
        yield {"node": node, "component": find_root(node)}


def grant_in_order(claims: Rows) -> Rows:
    """Grant requests in order unless another holder has a requested key; yield the granted claims.

    Each claim includes the initial state: its holder's `held_key` and its key's `holders` count.
    """
    holder_deltas = Counter()
    key_by_holder = {}
    for (_, holder), rows in itertools.groupby(
        claims, itemgetter("position", "holder")
    ):
        request = list(rows)
        current_key = key_by_holder.get(holder, request[0]["held_key"])
        holder_counts = {
            claim["key"]: claim["holders"]
            for claim in request
            if claim["key"] is not None
        }
        if any(
            count + holder_deltas[key] > (key == current_key)
            for key, count in holder_counts.items()
        ):
            continue
        holder_deltas[current_key] -= 1
        holder_deltas.update(holder_counts.keys())
        key_by_holder[holder] = request[0]["key"]
        yield from request


def move_in_order(moves: Rows) -> Rows:
    """Apply moves in order and yield the successful ones with the `origin` of the moved row.

    Each move includes the initial occupants of its two ids: `source_origin` and `target_origin`.
    """
    origin_by_id = {}
    for move in moves:
        source, target = move["source"], move["target"]
        origin = origin_by_id.setdefault(source, move["source_origin"])
        if origin is None:
            continue
        if target is not None:
            if origin_by_id.setdefault(target, move["target_origin"]) is not None:
                continue
            origin_by_id[target] = origin
        origin_by_id[source] = None
        yield move | {"origin": origin}
