import itertools
import math
import random
import struct
import zlib
from operator import itemgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.packing import Packer, assemble_sequences, pack_best_fit
from rollbook.llm.queries import best_fit_packing
from rollbook.sources.literals import literal_rows
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    make_edge_case_documents,
    collect_by_key,
    read_sample_column,
)
from tests.support.tables import assert_same_rows, collect_rows


def reference_pieces(texts, tokenizer, capacity):
    """Return each piece's start, length and packed token IDs, keyed by (doc_id, piece)."""
    pieces = {}
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text).ids, 2]
        boundaries = sorted({0, *range(len(token_ids), 0, -capacity)})
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            packed = struct.pack(f"<{end - start}I", *token_ids[start:end])
            pieces[doc_id, piece] = start, end - start, packed
    return pieces


def group_and_check_sequences(rows, capacity):
    """Group rows by sequence, asserting each is contiguous from offset 0 and within capacity."""
    sorted_rows = sorted(rows, key=itemgetter("sequence_id", "offset"))
    grouped = itertools.groupby(sorted_rows, itemgetter("sequence_id"))
    sequences = {key: list(sequence_rows) for key, sequence_rows in grouped}
    for sequence_rows in sequences.values():
        *offsets, total = itertools.accumulate(
            (row["length"] for row in sequence_rows), initial=0
        )
        assert [row["offset"] for row in sequence_rows] == offsets and total <= capacity
    return sequences


def make_lengths_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return literal_rows(spark, "doc_id long, piece int, length long", rows)


@given(st.lists(st.integers(1, 20)))
def test_assigns_each_item_to_best_fit_bin(lengths):
    bins, offsets, _ = pack_best_fit(lengths, 20)
    bin_loads = {}
    for length, bin_id, offset in zip(lengths, bins, offsets):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads.get(bin_id, 0) == best_fit_load
        bin_loads[bin_id] = offset + length


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="doesn't fit"):
        pack_best_fit([21], 20)


def test_sample_data_matches_reference(spark, sample_data, tokenizer):
    rows = collect_rows(best_fit_packing(spark, sample_data))
    pieces = reference_pieces(
        read_sample_column(sample_data, "documents", "text"), tokenizer, 1024
    )
    expected = [(*key, *span, zlib.crc32(ids)) for key, (*span, ids) in pieces.items()]
    actual = map(itemgetter("doc_id", "piece", "start", "length", "ids_crc32"), rows)
    assert sorted(actual) == sorted(expected)
    min_sequences = math.ceil(sum(row["length"] for row in rows) / 1024)
    assert len(group_and_check_sequences(rows, 1024)) <= 1.02 * min_sequences


def test_edge_case_documents_are_assembled_into_sequences(spark, vocabulary, tokenizer):
    documents = [
        *make_edge_case_documents(),
        (20, " x" * 63),
        (21, " x" * 64),
        (22, " x" * 127),
    ]
    packed_df = Packer(capacity=64).pack(
        make_documents_df(spark, documents), vocabulary
    )
    rows = collect_rows(packed_df)
    get_key = itemgetter("doc_id", "piece")
    get_content = itemgetter("start", "length", "ids")
    actual = {get_key(row): get_content(row) for row in rows}
    assert len(actual) == len(rows) and actual == reference_pieces(
        texts_by_id(documents), tokenizer, 64
    )
    assembled = collect_by_key(assemble_sequences(packed_df), "sequence_id")
    for sequence_id, sequence_rows in group_and_check_sequences(rows, 64).items():
        assert assembled[sequence_id]["ids"] == b"".join(
            row["ids"] for row in sequence_rows
        )
        assert assembled[sequence_id]["doc_ids"] == [
            row["doc_id"] for row in sequence_rows
        ]


def test_underfilled_bins_are_merged_hierarchically(spark):
    packer = Packer(capacity=100, group_items=6, fan_in=2)
    rows = collect_rows(packer.place(make_lengths_df(spark, [2] * 48)))
    assert len(rows) == 48 and len(group_and_check_sequences(rows, 100)) == 1


def test_multi_group_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = random.Random(1).choices(range(1, 700), k=6000)
    packer = Packer(group_items=400, fan_in=4)
    pieces_df = make_lengths_df(spark, lengths)
    rows = collect_rows(packer.place(pieces_df))
    assert len(group_and_check_sequences(rows, 1024)) <= 1.01 * sum(lengths) / 1024
    assert_same_rows(packer.place(pieces_df.repartition(5)), rows)


def test_no_documents(spark, vocabulary):
    assert collect_rows(Packer().pack(make_documents_df(spark, []), vocabulary)) == []
