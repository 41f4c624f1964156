"""Exact next-nibble counts for each context in a corpus, and the log odds derived from them.

A gram is a byte n-gram: a target byte and the bytes preceding it. A context is the last few of
those preceding bytes plus, when predicting the low nibble, the target's high nibble. The key
encodes the entire context, so keys never collide.

Each context has a slot with one cell per possible next nibble. A cell packs the log odds of that
nibble's four bits, so one lookup serves four predictions. Positive values favour the observed bit.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, floor, log2, shiftleft, struct

from rollbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
)
from rollbook.llm.corpus import select_texts
from rollbook.llm.tasks import Batches, Columns, iter_blocks, map_batches
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize_to_parquet

STEPS_PER_NAT = 16

# This byte never occurs in UTF-8. It pads contexts at the start of a text and is its end marker.
_BOUNDARY_BYTE = b"\xff"
_PSEUDOCOUNT = 0.2
_SUPPORT_THRESHOLD = 8
# A task flushes its partial counts to the shuffle once it has buffered this many n-grams.
_COUNT_BUFFER_GRAMS = 1 << 20
_GRAMS_PER_CHUNK = 2500


class Slots(NamedTuple):
    """In-memory context lookup table: keys in ascending order, with 16 cells per key."""

    keys: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array, cells: pa.Array) -> "Slots":
        """Build from context table rows, sorting and deduplicating by key."""
        keys, first_indices = np.unique(keys.to_numpy(), return_index=True)
        return cls(
            keys, flatten_bytes(cells)[0].view(np.uint32).reshape(-1, 16)[first_indices]
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a candidate slot index for each key and a mask of the keys that were found."""
        indices = np.searchsorted(self.keys[:-1], keys)
        return indices, (
            self.keys[indices] == keys if len(self.keys) else np.zeros(keys.shape, bool)
        )


class Grams(NamedTuple):
    """Distinct n-grams, the n-gram index at each position, and each text's start and length."""

    values: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        """Extract the n-grams of the texts, with `order` bytes of context."""
        windows, starts, lengths = build_byte_windows(texts)
        unused_bits = 56 - 8 * order
        values, indices = distinct(windows >> unused_bits)
        return cls(values << unused_bits, indices, starts, lengths)


def count_grams(documents: DataFrame, order: int) -> DataFrame:
    """Return each `gram` with `order` bytes of context and its `count`, sorted by context."""
    unused_bits = 56 - 8 * order

    def count_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        windows, starts, _ = build_byte_windows(texts)
        padding_indices = (starts[1:, None] - np.arange(1, 7)).ravel()
        grams = np.delete(windows >> unused_bits, padding_indices)
        grams.sort()
        runs = run_offsets(grams)
        return (grams[runs[:-1]] << unused_bits).view(np.int64), np.diff(runs)

    def merge_counts(buffer: list) -> tuple[np.ndarray, np.ndarray]:
        grams, counts = map(np.concatenate, zip(*buffer))
        sort_order = np.argsort(grams, kind="stable")
        run_starts = run_offsets(grams[sort_order])[:-1]
        return grams[sort_order[run_starts]], np.add.reduceat(
            counts[sort_order], run_starts
        )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for block in iter_blocks(batches):
            buffer.append(count_block(block["text"]))
            if sum(len(grams) for grams, _ in buffer[1:]) >= _COUNT_BUFFER_GRAMS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0][0]) >= _COUNT_BUFFER_GRAMS:
                    yield buffer.pop()
        if buffer:
            yield merge_counts(buffer)

    partial_counts = map_batches(
        select_texts(documents).select("text"), count_partition, "gram long, count long"
    )
    grams, _ = materialize_to_parquet(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    return materialize_to_parquet(grams.orderBy(shiftleft("gram", 8)))[0]


def build_context_table(grams: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Aggregate n-gram counts into one row per context, with `key`, `count` and `cells`.

    `left_out` holds the leave-one-out cells, each computed with one fewer occurrence of its nibble.
    """
    count_cols = [f"half_{nibble}" for nibble in range(16)]

    def count_nibbles(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            gram_values = batch["gram"].to_numpy().view(np.uint64)
            keys, slot_indices = np.unique(
                build_context_keys(gram_values, orders), return_inverse=True
            )
            counts = np.zeros((16, len(keys)), np.int64)
            gram_counts = batch["count"].to_numpy()[:, None, None]
            np.add.at(
                counts,
                (_split_nibbles(gram_values)[:, None], slot_indices),
                gram_counts,
            )
            yield keys, *counts

    def compute_cells(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            counts = np.stack([column.to_numpy() for column in batch.columns[1:]], 1)
            offsets = 16 * np.arange(len(batch) + 1)
            cells = (
                to_binary_array(_log_odds(counts, left_out), offsets)
                for left_out in (0, 1)
            )
            yield batch["key"], counts.sum(1), *cells

    partial_counts = map_batches(
        grams, count_nibbles, ", ".join(f"{name} long" for name in ["key", *count_cols])
    )
    total_counts = partial_counts.groupBy("key").sum(*count_cols)
    schema = "key long, count long, cells binary, left_out binary"
    return materialize_to_parquet(map_batches(total_counts, compute_cells, schema))[0]


def leave_one_out_cells(
    grams: DataFrame, table: DataFrame, orders: Sequence[int]
) -> DataFrame:
    """Return the `counts` and leave-one-out `cells` of all n-grams, with one row per chunk."""

    def split_into_chunks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _GRAMS_PER_CHUNK):
                gram_values, counts = (
                    c.to_numpy() for c in batch.slice(offset, _GRAMS_PER_CHUNK).columns
                )
                keys, _ = distinct(
                    build_context_keys(gram_values.view(np.uint64), orders).ravel()
                )
                yield gram_values[:1], [gram_values.tobytes()], [counts.tobytes()], [
                    keys
                ]

    def look_up_chunk_cells(batches: Batches) -> Iterator[Columns]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            gram_values = np.frombuffer(row["grams"][0].as_py(), np.uint64)
            slots = Slots.of(*row["slots"].flatten().flatten())
            yield row["counts"], [look_up_cells(gram_values, orders, slots).tobytes()]

    schema = "part long, grams binary, counts binary, keys array<long>"
    chunks, _ = materialize_to_parquet(map_batches(grams, split_into_chunks, schema))
    chunks = with_slots(chunks, table.selectExpr("key", "left_out AS cells"))
    return materialize_to_parquet(
        map_batches(chunks, look_up_chunk_cells, "counts binary, cells binary")
    )[0]


def split_by_frequency(table: DataFrame, limit: int) -> tuple[Slots, DataFrame | None]:
    """Split contexts into frequent and rare at a power-of-two count threshold.

    Returns up to `limit` frequent contexts in memory, and a DataFrame of the rest (None if empty).
    """
    log2_count = floor(log2("count"))
    running_total = 0
    rare = None
    for bucket, num_contexts in sorted(
        table.groupBy(log2_count).count().collect(), reverse=True
    ):
        running_total += num_contexts
        if running_total > limit:
            rare = table.filter(log2_count <= bucket).select("key", "cells")
            table = table.filter(log2_count > bucket)
            break
    common = table.select("key", "cells").toArrow()
    return Slots.of(*(column.combine_chunks() for column in common.columns)), rare


def with_slots(df: DataFrame, table: DataFrame) -> DataFrame:
    """Replace the `keys` of each `part` with `slots`: the matching table rows, or null if none."""
    matched = lookup_join(
        df.selectExpr("part", "explode(keys) AS key"), table, "key", "inner"
    )
    matched = matched.groupBy("part").agg(
        collect_list(struct("key", "cells")).alias("slots")
    )
    return df.drop("keys").join(matched, "part", "left")


def find_missing_keys(
    grams: Grams, cells: np.ndarray, orders: Sequence[int], common: Slots
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct context keys missing from `common`, and per-text offsets.

    `cells` is the result of `look_up_cells` for these n-grams against `common`.
    """
    # A byte's rarest context is the longest one for its low nibble, so checking that is enough.
    positions = np.flatnonzero((cells[:, -1, 1] == 0)[grams.at])
    text_indices = np.searchsorted(grams.starts, positions, "right") - 1
    in_bounds = positions < (grams.starts + grams.lengths)[text_indices]
    keys = build_context_keys(grams.values[grams.at[positions[in_bounds]]], orders)
    missing = ~common.find(keys)[1]
    keys = keys[missing]
    text_indices = np.repeat(text_indices[in_bounds], missing.sum((1, 2)))
    indices = np.lexsort((keys, text_indices))
    indices = indices[run_start_mask(text_indices[indices], keys[indices])]
    return keys[indices], np.searchsorted(
        text_indices[indices], np.arange(len(grams.starts) + 1)
    )


def look_up_cells(
    grams: np.ndarray, orders: Sequence[int], *tables: Slots
) -> np.ndarray:
    """Return cells with axes (gram, order, nibble). Contexts not in any table get zero log odds."""
    cells = np.zeros((len(orders), len(grams), 2), np.uint32)
    # Sorting makes each context contiguous and improves the cache locality of the searches.
    sort_order = np.argsort(grams << 8)
    grams = grams[sort_order]
    nibbles = _split_nibbles(grams)
    history = grams << 8
    for order_cells, order in zip(cells, orders):
        prefix_ids = (
            16 * np.cumsum(run_start_mask(history >> 64 - 8 * order)) + nibbles[:, 0]
        )
        # N-grams with the same context and high nibble share keys, so deduplicate before lookup.
        index_by_prefix = np.empty(prefix_ids[-1] + 16, np.int32)
        index_by_prefix[prefix_ids] = np.arange(len(grams))
        unique_indices = np.flatnonzero(
            index_by_prefix[prefix_ids] == np.arange(len(grams))
        )
        index_by_prefix[prefix_ids[unique_indices]] = np.arange(len(unique_indices))
        keys, key_indices = (
            build_context_keys(grams[unique_indices], [order])[:, 0],
            index_by_prefix[prefix_ids],
        )
        for table in (table for table in tables if len(table.keys)):
            slot_indices, found = (
                column.take(key_indices, axis=0) for column in table.find(keys)
            )
            order_cells |= table.cells.take(16 * slot_indices + nibbles) * found
    inverse_order = np.empty_like(sort_order)
    inverse_order[sort_order] = np.arange(len(grams))
    return (
        cells.view(np.uint64)
        .transpose(1, 0, 2)
        .take(inverse_order, axis=0)
        .view(np.uint32)
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values, in no particular order, and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def build_context_keys(grams: np.ndarray, orders: Sequence[int]) -> np.ndarray:
    """Build context keys with axes (gram, order, nibble).

    Each key uses 3 bits for the order, 56 for the context bytes and 5 for the optional high nibble.
    """
    keys = np.empty((len(grams), len(orders), 2), np.uint64)
    for i, order in enumerate(orders):
        context = grams << 8 >> 64 - 8 * order << 5 | np.uint64(order << 61)
        keys[:, i, 0], keys[:, i, 1] = context, context | 16 | grams >> 60
    return keys.view(np.int64)


def build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding 8-byte windows, plus each text's start offset and window count.

    Each window is a uint64 with the target byte in the top 8 bits, above the seven preceding bytes.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    joined = (_BOUNDARY_BYTE * 7).join([b"", *lowercased]) + _BOUNDARY_BYTE
    lengths = np.array([len(text) + 1 for text in lowercased])
    windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    return windows, lengths_to_offsets(lengths + 6)[:-1], lengths


def _split_nibbles(grams: np.ndarray) -> np.ndarray:
    return np.stack([grams >> 60, grams >> 56 & 15], 1).astype(np.uint8)


def _log_odds(counts: np.ndarray, left_out: int) -> np.ndarray:
    """Convert nibble counts to cells of four log odds, each quantised to an even int8.

    The lowest bit of a cell flags whether its context meets the support threshold.
    """
    counts = counts.reshape(-1, 16)
    log_odds = np.zeros((len(counts), 16, 4), np.int8)
    for bit in range(4):
        bit_counts = counts.reshape(len(counts), 1 << bit, 2, -1).sum(3)
        observed = np.maximum(bit_counts - left_out, 0)
        opposite = bit_counts[:, :, ::-1]
        nats = np.log(observed + _PSEUDOCOUNT) - np.log(opposite + _PSEUDOCOUNT)
        quantised = 2 * np.rint(nats * STEPS_PER_NAT / 2).clip(-63, 63)
        log_odds[:, :, bit] = np.repeat(
            quantised.reshape(len(counts), -1), 8 >> bit, axis=1
        )
    has_support = counts.sum(1) - left_out >= _SUPPORT_THRESHOLD
    return (log_odds.view(np.uint32)[:, :, 0] | has_support[:, None]).ravel()
