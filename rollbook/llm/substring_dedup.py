"""Remove repeated substrings using a depth-limited radix sort of all suffixes in the corpus.

Suffixes are sorted on their first `window` bytes only, most significant digit first. Those still
tied at that depth are exactly the repeated windows.

The first digit, which Spark partitions on, is the window's minimizer rather than its first byte.
Identical windows share a minimizer, and so do long runs of adjacent suffixes. This pass therefore
shuffles one small row per run, and shuffles text only for buckets that may contain duplicates.
Buckets within the size limit are sorted on their raw bytes in a single task. Skewed buckets have
their runs deduplicated and go through another distributed pass, using minimizers of longer n-grams.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from rollbook.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from rollbook.llm.corpus import deduplicate_by_id, select_texts
from rollbook.llm.suffixes import Minimizers, find_repeated_suffixes
from rollbook.llm.tasks import Batches, Columns, iter_blocks, map_batches, map_groups
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize_to_parquet

# Every run includes a full window of bytes, so it counts as at least this many suffixes.
_MIN_RUN_LOAD = 16
_SUFFIXES_PER_BATCH = 1 << 14


def remove_repeated_substrings(
    documents: DataFrame, window: int = 400, *, bucket_suffixes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Texts are processed as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within a single document. Windows never cross document boundaries. Returns one row per
    document with `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, `end`) and the
    `remaining` bytes, which may begin or end mid-character. No task sorts a bucket with more than
    `bucket_suffixes` suffixes.

    A null text is treated as empty, and texts shorter than the window are unchanged. Long texts are
    read in full. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    lexicographically greatest text. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"the window must be positive, not {window}")
    texts = deduplicate_by_id(select_texts(documents)).selectExpr(
        "doc_id AS id", "binary(text) AS text"
    )
    spans = _find_repeated_spans(texts, window, max(1, window // 4), bucket_suffixes)
    texts_with_spans = texts.join(_collect_spans_by_id(spans), "id", "left")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, remaining binary"
    return map_batches(texts_with_spans, _remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, window: int, ngram_size: int, bucket_suffixes: int
) -> DataFrame:
    """Return spans (`id`, `start`, `end`) covering exactly the repeated windows; they may overlap."""
    runs, _ = materialize_to_parquet(
        _assign_minimizer_buckets(texts, Minimizers(window, ngram_size))
    )
    bucket_stats = runs.groupBy("bucket").agg(
        ((count("*") > 1) | bool_or("echo")).alias("tied"),
        (F.sum(greatest("suffixes", lit(_MIN_RUN_LOAD))) > bucket_suffixes).alias(
            "crowded"
        ),
    )
    candidates = lookup_join(
        runs, bucket_stats.filter("tied"), "bucket", "inner"
    ).selectExpr(
        "id", "start", f"start + suffixes + {window - 1} AS end", "bucket", "crowded"
    )
    schema = "id long, start long, bucket long, crowded boolean, text binary"
    fragments, _ = materialize_to_parquet(
        map_batches(
            texts.join(_collect_spans_by_id(candidates), "id"),
            _extract_fragments,
            schema,
        )
    )

    spans = map_groups(
        fragments.filter("NOT crowded"),
        ["bucket"],
        lambda batch, offsets: _sort_buckets(batch, offsets, window),
        "id long, start long, end long",
    )
    skewed = fragments.filter("crowded")
    return (
        spans
        if skewed.isEmpty()
        else spans.union(
            _find_spans_in_skewed_buckets(skewed, window, ngram_size, bucket_suffixes)
        )
    )


def _find_spans_in_skewed_buckets(
    fragments: DataFrame, window: int, ngram_size: int, bucket_suffixes: int
) -> DataFrame:
    """Find repeated spans in skewed buckets by recursing on their distinct fragment texts.

    A duplicated fragment is emitted as a single span, so spans found inside it are not propagated
    to its copies. Its text stays in the recursion so that other fragments can match against it. The
    n-gram size grows until it equals the window. At that point each fragment is a single window,
    so counting duplicates is sufficient.
    """
    distinct = fragments.groupBy("text").agg(
        count("*").alias("copies"),
        F.min("id").alias("owner"),
        F.min("start").alias("origin"),
    )
    distinct, _ = materialize_to_parquet(
        distinct.withColumn("id", monotonically_increasing_id())
    )
    duplicates = lookup_join(
        fragments, distinct.filter("copies > 1").select("text"), "text", "left_semi"
    )
    spans = duplicates.selectExpr("id", "start", "start + length(text) AS end")
    if ngram_size == window:
        return spans
    next_ngram_size = window - (window - ngram_size) // 8
    inner_spans = _find_repeated_spans(
        distinct.select("id", "text"), window, next_ngram_size, bucket_suffixes
    )
    source_positions = distinct.filter("copies = 1").select("id", "owner", "origin")
    inner_spans = lookup_join(inner_spans, source_positions, "id", "inner")
    return spans.union(
        inner_spans.selectExpr("owner", "origin + start", "origin + end")
    )


def _collect_spans_by_id(spans: DataFrame) -> DataFrame:
    """Collect `spans` into one list per text. The list size is bounded by the text length."""
    return spans.groupBy("id").agg(
        collect_list(struct(*spans.columns[1:])).alias("spans")
    )


def _assign_minimizer_buckets(texts: DataFrame, minimizers: Minimizers) -> DataFrame:
    def compute_runs(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            for text_idx, *run_columns in minimizers.runs(
                *flatten_bytes(block["text"])
            ):
                yield block["id"].take(text_idx), *run_columns

    return map_batches(
        texts,
        compute_runs,
        "id long, start long, suffixes long, bucket long, echo boolean",
    )


def _flatten_spans(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the row index of each span in the block, followed by one array per span field."""
    rows = offsets_to_row_indices(
        lengths_to_offsets(pc.list_value_length(block["spans"]).fill_null(0).to_numpy())
    )
    fields = block["spans"].flatten().flatten()
    return rows, *(field.to_numpy(zero_copy_only=False) for field in fields)


def _extract_fragments(batches: Batches) -> Iterator[Columns]:
    """Extract each run's bytes. Spark's `substring` would copy the whole text for every run."""
    for block in iter_blocks(batches):
        rows, starts, ends, buckets, is_skewed = _flatten_spans(block)
        texts = block["text"].to_pylist()
        ranges = zip(rows.tolist(), starts.tolist(), ends.tolist())
        fragments = [texts[row][start:end] for row, start, end in ranges]
        yield block["id"].take(rows), starts, buckets, is_skewed, fragments


def _sort_buckets(
    batch: pa.RecordBatch, offsets: np.ndarray, window: int
) -> Iterator[Columns]:
    """Finish the radix sort for a batch of complete buckets and yield the repeated spans.

    Duplicate fragments are emitted whole. One copy is still sorted so that other fragments can
    match against it.
    """
    ids = batch["id"].to_numpy()
    source_starts = batch["start"].to_numpy()
    bucket_idx = offsets_to_row_indices(offsets)
    data, byte_offsets = flatten_bytes(batch["text"])
    lengths = np.diff(byte_offsets)
    text_codes = batch["text"].dictionary_encode().indices.to_numpy()
    _, first_rows, counts = np.unique(text_codes, return_index=True, return_counts=True)
    is_duplicate = counts[text_codes] > 1
    yield ids[is_duplicate], source_starts[is_duplicate], (source_starts + lengths)[
        is_duplicate
    ]

    rows_to_sort = first_rows[
        np.logical_or.reduceat(~is_duplicate, offsets[:-1])[bucket_idx[first_rows]]
    ]
    suffix_counts = lengths - window + 1
    bucket_sizes = np.bincount(
        bucket_idx[rows_to_sort], suffix_counts[rows_to_sort]
    ).astype(np.int64)
    chunk_idx = (
        lengths_to_offsets(bucket_sizes)[bucket_idx[rows_to_sort]]
        // _SUFFIXES_PER_BATCH
    )
    for chunk_start, chunk_end in itertools.pairwise(run_offsets(chunk_idx)):
        rows = rows_to_sort[chunk_start:chunk_end]
        suffix_rows = np.repeat(rows, suffix_counts[rows])
        suffix_starts = concat_ranges(byte_offsets[rows], suffix_counts[rows])
        repeated_idx = find_repeated_suffixes(
            data, suffix_starts, bucket_idx[suffix_rows], window
        )
        repeated_idx = repeated_idx[~is_duplicate[suffix_rows[repeated_idx]]]
        run_bounds = run_offsets(
            suffix_rows[repeated_idx], repeated_idx - np.arange(len(repeated_idx))
        )
        run_starts = repeated_idx[run_bounds[:-1]]
        span_starts = (
            source_starts[suffix_rows[run_starts]]
            + suffix_starts[run_starts]
            - byte_offsets[suffix_rows[run_starts]]
        )
        yield ids[suffix_rows[run_starts]], span_starts, span_starts + np.diff(
            run_bounds
        ) + window - 1


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    for block in iter_blocks(batches):
        rows, starts, ends = _flatten_spans(block)
        texts = block["text"].to_pylist()
        lengths = np.array([len(text) for text in texts])
        # Leave a one-byte gap after each text so that all texts' spans can be merged in one pass.
        base_offsets = lengths_to_offsets(lengths + 1)[rows]
        order = np.argsort(starts + base_offsets)
        rows = rows[order]
        starts = starts[order]
        base_offsets = base_offsets[order]
        max_ends = np.maximum.accumulate(ends[order] + base_offsets)
        is_start = starts + base_offsets > np.append(-1, max_ends)[:-1]
        rows = rows[is_start]
        starts = starts[is_start]
        ends = (max_ends - base_offsets)[np.roll(is_start, -1)]

        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        for row in np.flatnonzero(np.diff(offsets)):
            span_slice = slice(offsets[row], offsets[row + 1])
            gaps = zip([0, *ends[span_slice]], [*starts[span_slice], None])
            texts[row] = b"".join(texts[row][start:end] for start, end in gaps)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield block["id"], lengths, to_list_array(spans, offsets), texts
