"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import to_binary_array, lengths_to_offsets, run_offsets
from rollbook.session import temporary_setting

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]

BLOCK_BYTES = 1 << 20
_STRIPE_CELLS = 1 << 16


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Wrap `mapInArrow` for a function that yields plain columns in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # The Python worker is reused, and its next task may need this memory for NumPy.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def arrow_batch_limit(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Limit Arrow batches to about `size` bytes for jobs run within this context.

    Several copies of each batch are held across JVM off-heap memory and the Python worker.
    """
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(size)
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Batches:
    """Yield row slices with about `size` bytes of `column`. An oversized row ends its slice."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in itertools.pairwise(run_offsets(byte_offsets // size)):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], Columns],
    ddl: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `kernel` to each block of `text`, replacing it with the output columns in `ddl`."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches, size=size):
            yield *block.drop_columns("text").columns, *kernel(block["text"])

    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(ddl)])
    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `kernel` to batches of complete groups and their offsets. Keys must be integers.

    Unlike `applyInArrow`, this scales to millions of tiny groups. The caller must bound group size.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def process_partition(batches: Batches) -> Iterator[Columns]:
        carryover = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*carryover, batch])
            complete_offsets = get_group_offsets(batch)[:-1]
            carryover = [batch.slice(complete_offsets[-1])]
            if complete_offsets[-1]:
                yield from kernel(
                    batch.slice(0, complete_offsets[-1]), complete_offsets
                )
        for batch in carryover:
            yield from kernel(batch, get_group_offsets(batch))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, ddl
    )


def aggregate_striped_counts(
    df: DataFrame,
    count_fn: Callable[[Batches], np.ndarray],
    finalize_fn: Callable[[np.ndarray], np.ndarray],
    table: np.ndarray,
) -> np.ndarray:
    """Populate a fixed-size model `table` from counts aggregated over all rows.

    Each task counts into an array the same length as the table. The arrays are split into stripes,
    which are shuffled, summed and passed through `finalize_fn` in parallel. Only the finalized
    table is collected; stripes with no counts are left unchanged.
    """

    def count_partition(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        counts = count_fn(itertools.chain([first_batch], batches))
        for start in range(0, len(counts), _STRIPE_CELLS):
            stripe = counts[start : start + _STRIPE_CELLS]
            if len(indices := np.flatnonzero(stripe)):
                values = stripe[indices].astype("<u4")
                yield [start], [indices.astype("<u2").tobytes()], [values.tobytes()]

    def merge_stripes(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for start, partials in itertools.groupby(rows, lambda row: row[0].as_py()):
            total = np.zeros(min(_STRIPE_CELLS, size - start))
            for _, indices, counts in partials:
                total[np.frombuffer(indices.as_py(), "<u2")] += np.frombuffer(
                    counts.as_py(), "<u4"
                )
            yield [start], to_binary_array(
                finalize_fn(total).astype(dtype), np.array([0, len(total)])
            )

    size, dtype = len(table), table.dtype
    stripes = map_batches(
        df, count_partition, "start long, cells binary, counts binary"
    )
    stripes = stripes.repartition("start").sortWithinPartitions("start")
    for start, values in map_batches(
        stripes, merge_stripes, "start long, values binary"
    ).collect():
        table[start : start + _STRIPE_CELLS] = np.frombuffer(values, dtype)
    return table
