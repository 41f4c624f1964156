"""Skew-tolerant running aggregates over each key's ordered rows.

A window partitioned by key sorts all of a key's rows in one task. `ChunkedWindow` samples the rows
and splits hot keys into chunks. The window then runs per key and chunk, and each chunk gets its
carry-over from a small table with one summary row per chunk. Sampling only determines the chunk
boundaries; results are always exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from rollbook.functions.text import as_column
from rollbook.session import group_rows
from rollbook.sources.scratch import materialize_to_parquet

# Chunks target the configured row count, with the number of chunks clamped to this range. The
# maximum limits the boundary list and the broadcast summaries (at most two per boundary).
_MIN_CHUNKS = 16
_MAX_CHUNKS = 16_000
_SAMPLES_PER_CHUNK = 20


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row."""

    value: Column
    accumulate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    # For order-dependent values, the aggregate that selects a chunk's value by position.
    pick: Callable[[str, Column], Column] | None = None
    backwards: bool = False


def _last_non_null(name: str) -> Column:
    return last(name, ignorenulls=True)


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the nearest preceding non-null value."""
    return RunningAggregate(as_column(value), _last_non_null, coalesce, max_by)


def next_non_null(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the nearest following non-null value."""
    return RunningAggregate(
        as_column(value), _last_non_null, coalesce, min_by, backwards=True
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Build a running maximum over the preceding rows, null if they have no values."""
    return RunningAggregate(as_column(value), F.max, greatest)


def sum_before(value: Column | str) -> RunningAggregate:
    """Build a running sum of integers or booleans over the preceding rows, defaulting to zero."""
    return RunningAggregate(
        as_column(value).cast("bigint"),
        F.sum,
        lambda chunk_sum, carry: coalesce(chunk_sum, lit(0)) + coalesce(carry, lit(0)),
    )


class ChunkedWindow:
    """An ordered window per key, split into chunks small enough for one task to sort.

    `like` is sampled for chunk boundaries. It needs the `key` and `order` columns and should be
    distributed like the rows to be scanned, so a cheap scan of the raw feed is enough. The columns
    must hold integers, booleans, dates, plain strings or structs of these; nulls sort first. An
    empty `key` gives a global window. Pass the row `count`, if known, to save a Spark job.
    """

    def __init__(
        self,
        like: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
    ):
        self._key = list(key)
        self._order = list(order)
        self._group = [*key, "_chunk"]
        # Split keys are tracked by hash. A collision only costs an extra summary row.
        self._key_hash = f"xxhash64({', '.join(['0', *key])})"
        positions = like.select(*key, *order)
        self._position_type = positions.schema
        count = positions.count() if count is None else count
        self._cuts, self._cut_keys = self._sample_cuts(positions, count)

    def scan(
        self, df: DataFrame, *, cheap: bool = False, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per running aggregate, plus the helper column `_chunk`.

        Keep `_chunk` between scans with this window, and drop it before using a different window.
        If any key is split, `df` is read twice, so it is materialized unless `cheap` is set.
        """
        if self._cuts and not cheap:
            df, _ = materialize_to_parquet(df)
        if "_chunk" not in df.columns:
            df = self._with_chunk(df)
        df = df.withColumns(
            {f"_in_{name}": agg.value for name, agg in aggregates.items()}
        )
        if self._cuts:
            df = self._with_carry(df, aggregates)
        results = {
            name: agg.merge(
                _apply_window(agg, f"_in_{name}", self._group, self._order),
                col(f"_carry_{name}") if self._cuts else lit(None),
            )
            for name, agg in aggregates.items()
        }
        temp_columns = [
            prefix + name for name in aggregates for prefix in ("_in_", "_carry_")
        ]
        return df.withColumns(results).drop(*temp_columns)

    def _sample_cuts(
        self, positions: DataFrame, row_count: int
    ) -> tuple[list[str], list[int]]:
        """Return the sorted chunk boundaries as JSON, and the hashes of the keys they split."""
        max_rows = group_rows(positions.sparkSession)
        if row_count <= max_rows:
            return [], []
        chunk_size = math.ceil(
            row_count / min(max(row_count // max_rows, _MIN_CHUNKS), _MAX_CHUNKS)
        )
        stride = min(_SAMPLES_PER_CHUNK, chunk_size)
        key_window = Window.partitionBy(expr(self._key_hash)).orderBy(
            *positions.columns
        )
        boundaries = sort_array(collect_set(struct(*positions.columns)))
        return tuple(
            positions.sample(stride / chunk_size, seed=0)
            .withColumn("_rank", row_number().over(key_window))
            .filter(f"_rank % {stride} = 0")
            .agg(
                boundaries.alias("cuts"),
                expr(f"collect_set({self._key_hash}) AS hashes"),
            )
            .selectExpr("transform(cuts, cut -> to_json(cut))", "hashes")
            .first()
        )

    def _with_chunk(self, df: DataFrame) -> DataFrame:
        """Assign each row's `_chunk` by binary search over the boundaries, one bit per step.

        Each step embeds only the boundaries it can reach, so each appears in the plan once. Never
        filter on `_chunk`: predicate pushdown doubles the filter expression at every step.
        """
        position = struct(*self._key, *self._order)
        df = df.withColumns({"_position": position, "_chunk": lit(0)})
        for bit in reversed(range(max(len(self._cuts).bit_length(), 1))):
            boundaries_json = ",".join(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            boundaries = from_json(
                lit(f"[{boundaries_json}]"), ArrayType(self._position_type)
            )
            bit_value = when(
                get(boundaries, "_chunk") <= col("_position"), 1
            ).otherwise(0)
            df = df.withColumn("_chunk", col("_chunk") * 2 + bit_value)
        return df.drop("_position")

    def _with_carry(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Add each aggregate's carry-over from the other chunks of a split key."""
        summaries = []
        for name, agg in aggregates.items():
            column = f"_in_{name}"
            position = when(isnotnull(column), struct(*self._order))
            summary = agg.pick(column, position) if agg.pick else agg.accumulate(column)
            summaries.append(summary.alias(column))
        is_split_key = f"{self._key_hash} IN ({', '.join(map(str, self._cut_keys))})"
        chunks = df.filter(is_split_key).groupBy(*self._group).agg(*summaries)
        # With no key, Spark warns about a single-partition window. It only holds one row per chunk.
        carry = chunks.select(
            *(col(key).alias(f"_of_{key}") for key in self._group),
            *(
                _apply_window(agg, f"_in_{name}", self._key, ["_chunk"]).alias(
                    f"_carry_{name}"
                )
                for name, agg in aggregates.items()
            ),
        )
        join_condition = expr(
            " AND ".join(f"{key} <=> _of_{key}" for key in self._group)
        )
        joined = df.join(broadcast(carry), join_condition, "left")
        return joined.drop(*(f"_of_{key}" for key in self._group))


def _apply_window(
    agg: RunningAggregate,
    column: str,
    partition_by: Sequence[str],
    order: Sequence[str],
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(
        *map(desc if agg.backwards else asc, order)
    )
    return agg.accumulate(column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    after: int = 0,
    only: Column | None = None,
    count: int | None = None,
) -> DataFrame:
    """Assign consecutive row numbers starting at `after + 1`. Rows excluded by `only` get null.

    `df` is read several times, so pass a table or a materialized DataFrame.
    """
    should_number = lit(True) if only is None else only
    scanned = ChunkedWindow(df, [], order, count).scan(
        df, cheap=True, _earlier=sum_before(should_number)
    )
    numbered = scanned.withColumn(
        name, when(should_number, col("_earlier") + after + 1)
    )
    return numbered.drop("_earlier", "_chunk")


def deduplicate_and_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Drop duplicates and assign increasing row numbers, possibly with gaps, in a single shuffle.

    Only exact duplicates should tie on `order`. `df` is read several times, as in `number_rows`.
    """
    scanned = ChunkedWindow(df, [], order).scan(
        df, cheap=True, _earlier=sum_before(lit(True))
    )
    row = struct(*df.columns)
    is_duplicate = row.eqNullSafe(
        lag(row).over(Window.partitionBy("_chunk").orderBy(*order))
    )
    deduplicated = scanned.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy")
    return deduplicated.select(*df.columns, (col("_earlier") + 1).alias(name))
