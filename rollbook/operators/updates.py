"""Last-write-wins updates: keep the latest write per key, then apply the writes with one join."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, min_by, struct, when
from pyspark.sql.types import StructType

from rollbook.functions.text import as_column
from rollbook.operators.joins import lookup_join, union_all


def last_write(
    condition: Column, order: Column | str = "seq", **values: Column | str
) -> Column:
    """Aggregate to the `values` of the last row matching `condition`, or null if none matches.

    The values are wrapped in a struct to distinguish writing a null from not writing at all.
    """
    payload = struct(*(as_column(value).alias(name) for name, value in values.items()))
    return max_by(payload, when(condition, as_column(order)))


def update_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Apply `updates`, one row per key, to the target. Unmatched keys are ignored.

    Each struct column of `updates` is a write produced by `last_write`: if it is non-null, its
    fields overwrite the target columns of the same names. Other columns are passed through, and
    `is_changed` flags the updated rows.
    """
    writes = [
        field for field in updates.schema if isinstance(field.dataType, StructType)
    ]
    assignments = {
        column: expr(f"IF({write.name} IS NULL, {column}, {write.name}.{column})")
        for write in writes
        for column in write.dataType.names
    }
    assignments["is_changed"] = expr(
        " OR ".join(f"{w.name} IS NOT NULL" for w in writes)
    )
    updated = target.join(updates, key, "left").withColumns(assignments)
    return updated.drop(*(write.name for write in writes))


def first_per_key(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Return the earliest row per key. Partial aggregation reduces hot keys before the shuffle."""
    return df.groupBy(key).agg(min_by(struct("*"), order).alias("row")).select("row.*")


class Layer(NamedTuple):
    """A change set that deletes existing rows with the keys in `drops`, then appends `rows`."""

    rows: DataFrame
    drops: DataFrame | None = None


def merge_layers(layers: Sequence[Layer], key: str | None) -> Layer:
    """Compact the layers into a single layer equivalent to applying them in order."""
    deletes = [layer.drops.select(key) for layer in layers if layer.drops is not None]
    return Layer(
        apply_layers(layers, key), union_all(deletes).distinct() if deletes else None
    )


def apply_layers(layers: Sequence[Layer], key: str | None) -> DataFrame:
    """Build the table by applying the layers in order, with a single join for all deletes."""
    deletes = [
        layer.drops.select(key, lit(index).alias("_dropped_in"))
        for index, layer in enumerate(layers)
        if layer.drops is not None
    ]
    if not deletes:
        return union_all(layer.rows for layer in layers)
    all_rows = union_all(
        layer.rows.withColumn("_added_in", lit(index))
        for index, layer in enumerate(layers)
    )
    latest_deletes = (
        union_all(deletes).groupBy(key).agg(F.max("_dropped_in").alias("_dropped_in"))
    )
    live_rows = lookup_join(all_rows, latest_deletes, key).filter(
        "_dropped_in IS NULL OR _added_in >= _dropped_in"
    )
    return live_rows.select(*layers[0].rows.columns)
