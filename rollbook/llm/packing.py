"""Pack documents into training sequences with hierarchical residual best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. The remaining bins become the items of the next level, where
several groups are merged and repacked, until only one group is left.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from rollbook.llm.bpe import ENCODING_BLOCK_BYTES, Encoder
from rollbook.llm.corpus import deduplicate_by_id, select_texts
from rollbook.llm.tasks import Batches, Columns, iter_blocks, map_batches
from rollbook.llm.vocabulary import Vocabulary
from rollbook.sources.scratch import materialize_to_parquet

_PIECE_KEY = ["doc_id", "piece"]


@dataclass(frozen=True)
class Packer:
    """Packs documents, each followed by `end_id`, into sequences of at most `capacity` tokens.

    Each task packs about `group_items` items, and `fan_in` groups are merged at the next level. A
    bin is final once its fill ratio reaches `nearly_full`.
    """

    capacity: int = 1024
    end_id: int = 2
    group_items: int = 50_000
    fan_in: int = 8
    nearly_full: float = 0.99

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and group_items"
            )

    def pack(self, documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Return the pieces from `cut` with their token ids, `sequence_id` and `offset`.

        Texts are encoded twice, which is cheaper than storing the token ids during packing.
        """
        pieces = self.cut(documents, vocabulary)
        return self.place(pieces.drop("ids")).join(
            pieces.select(*_PIECE_KEY, "ids"), _PIECE_KEY
        )

    def cut(self, documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Encode documents into pieces: `doc_id`, `piece`, `start`, `length` and packed `ids`.

        Only documents longer than `capacity` are split, and only the first piece can be short. A
        null or empty text yields one piece containing `end_id`. Rows with a null id are dropped,
        and the rest are deduplicated by id, keeping the lexicographically greatest text. Empty
        input returns no rows.
        """
        encoder = Encoder(vocabulary)
        capacity = self.capacity
        end_id = self.end_id

        def encode_and_split(batches: Batches) -> Iterator[Columns]:
            for block in iter_blocks(batches, size=ENCODING_BLOCK_BYTES):
                ids, offsets = encoder(block["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                token_counts = np.diff(offsets) + 1
                piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
                doc_idx = offsets_to_row_indices(piece_offsets)
                piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
                ends = (token_counts[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
                lengths = np.minimum(ends, capacity)
                packed_ids = to_binary_array(ids, lengths_to_offsets(lengths))
                yield block["doc_id"].take(
                    doc_idx
                ), piece_idx, ends - lengths, lengths, packed_ids

        texts = deduplicate_by_id(select_texts(documents))
        schema = "doc_id long, piece int, start long, length long, ids binary"
        return map_batches(texts, encode_and_split, schema)

    def place(self, pieces: DataFrame) -> DataFrame:
        """Assign a `sequence_id` and `offset` to each piece.

        Each piece needs a unique (`doc_id`, `piece`) key and a `length`. Other columns are shuffled
        with the pieces, so they should be narrow. Ties in length are broken by key, which makes the
        result independent of partitioning.
        """
        pieces, num_pieces = materialize_to_parquet(
            pieces.drop("sequence_id", "offset")
        )
        num_groups = max(1, math.ceil(num_pieces / self.group_items))
        group_col = pmod(xxhash64(*_PIECE_KEY), num_groups).alias("group")
        items = pieces.select(
            group_col, *_PIECE_KEY, "length", struct("*").alias("row")
        )
        packed = self._pack_level(items, _PIECE_KEY, num_groups, 0)
        return packed.select("row.*", "sequence_id", "offset")

    def _pack_level(
        self,
        items: DataFrame,
        key_cols: Sequence[str],
        num_groups: int,
        group_offset: int,
    ) -> DataFrame:
        """Pack each `group`, then recursively repack underfilled bins and remap their items."""
        capacity = self.capacity
        min_fill = self.nearly_full * self.capacity
        max_bins = self.group_items // self.fan_in

        def pack_group(table: pa.Table) -> pa.Table:
            tie_breakers = [(name, "ascending") for name in key_cols]
            table = table.sort_by([("length", "descending"), *tie_breakers])
            bins, offsets, fills = pack_best_fit(table["length"].to_pylist(), capacity)
            base_id = (group_offset + table["group"][0].as_py()) << 32
            residual = fills[bins] * (
                _select_bins_to_repack(fills, min_fill, max_bins)[bins] & (offsets == 0)
            )
            new_columns = {
                "sequence_id": base_id + bins,
                "offset": offsets,
                "residual": residual,
            }
            return pa.table(dict(zip(table.column_names, table.columns)) | new_columns)

        new_fields = StructType.fromDDL("sequence_id long, offset long, residual long")
        schema = StructType([*items.schema, *new_fields])
        packed = items.groupBy("group").applyInArrow(pack_group, schema)
        packed, _ = materialize_to_parquet(packed)
        if num_groups == 1:
            return packed

        residuals = packed.filter("residual > 0").selectExpr(
            f"group div {self.fan_in} AS group",
            "sequence_id AS bin",
            "residual AS length",
        )
        next_num_groups = math.ceil(num_groups / self.fan_in)
        bin_mapping = self._pack_level(
            residuals, ["bin"], next_num_groups, group_offset + num_groups
        ).selectExpr("bin AS sequence_id", "sequence_id AS target", "offset AS shift")
        return packed.join(bin_mapping, "sequence_id", "left").select(
            *items.columns,
            coalesce("target", "sequence_id").alias("sequence_id"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )


def _select_bins_to_repack(
    fills: np.ndarray, min_fill: float, max_bins: int
) -> np.ndarray:
    """Return a mask of up to `max_bins` underfilled bins to repack, preferring the emptiest.

    Best fit leaves at most one half-empty bin per group, and every merge needs such a bin. The next
    level can therefore use only a few merge candidates, and the emptiest bins are the best ones.
    All other bins are final.
    """
    is_selected = np.zeros(len(fills), bool)
    is_selected[np.argsort(fills, kind="stable")[:max_bins]] = True
    return is_selected & (fills < min_fill)


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin that fits it.

    Returns each item's bin, each item's offset within that bin, and each bin's fill level.
    """
    bins, offsets, fills = [], [], []
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a sequence of {capacity}"
            )
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_idx = capacity, len(fills)
            fills.append(0)
        bins.append(bin_idx)
        offsets.append(fills[bin_idx])
        fills[bin_idx] += length
        bins_by_free_space.setdefault(free_space - length, []).append(bin_idx)
        free_space_mask |= 1 << (free_space - length)
    return (
        np.array(bins, np.int64),
        np.array(offsets, np.int64),
        np.array(fills, np.int64),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`: `ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
