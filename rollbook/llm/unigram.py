"""A smoothed unigram language model, used as the baseline for more complex models."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    rint,
)

from rollbook.llm.arrays import (
    to_list_array,
    split_lowercase_words,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from rollbook.llm.corpus import deduplicate_by_id, select_texts
from rollbook.llm.tasks import (
    Batches,
    Columns,
    arrow_batch_limit,
    iter_blocks,
    map_batches,
    map_texts,
)
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize_to_parquet

_BLOCK_BYTES = 4 << 20
_COUNT_BUFFER_BYTES = 16 << 20
_MAX_COMMON_WORD_LENGTH = 64
# Sum logarithms as fixed-point integers so the result doesn't depend on summation order.
_LOG_FIXED_POINT_SCALE = 1 << 32


@dataclass(frozen=True)
class WordCounts:
    """A (`word`, `count`) table, plus the numbers of distinct words, total words and texts."""

    table: DataFrame
    distinct: int
    words: int
    texts: int


def count_words(documents: DataFrame) -> WordCounts:
    """Count words across all rows, lowercasing A-Z. Null texts are treated as empty."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            block_counts = []
            for block in iter_blocks([batch], size=_BLOCK_BYTES):
                words, _ = split_lowercase_words(block["text"])
                counts = np.bincount(words.indices)
                block_counts.append(pa.table({"word": words.dictionary, "n": counts}))
            by_word = pa.concat_tables(block_counts).group_by("word", use_threads=False)
            yield from (
                chunk.columns
                for chunk in by_word.aggregate([("n", "sum")]).to_batches()
            )
            yield [None], [len(batch)]

    partial_counts = map_batches(
        select_texts(documents).select("text"),
        count_partition,
        "word string, count long",
    )
    with arrow_batch_limit(documents.sparkSession, _COUNT_BUFFER_BYTES):
        word_counts, _ = materialize_to_parquet(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
    num_distinct, num_words, num_texts = word_counts.selectExpr(
        "count(word)",
        "sum(if(word IS NULL, 0, count))",
        "sum(if(word IS NULL, count, 0))",
    ).first()
    return WordCounts(
        word_counts.dropna(), num_distinct, num_words or 0, num_texts or 0
    )


def score_words(
    documents: DataFrame,
    counts: WordCounts,
    smoothing: float = 0.1,
    common_words: int = 500_000,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each document.

    A document's tokens are its words plus an end-of-text token. The score is the sum of
    log10((c + s) / (N + s * (V + 1))) over its tokens, where c is the token's count, s the
    smoothing, N the number of training tokens and V the vocabulary size. Up to `common_words` of
    the most frequent words are looked up map-side; the rest are joined to the counts table.

    A null or empty text has only the end-of-text token. Rows with null ids are dropped, and
    duplicate ids resolve to their maximum text. Empty input produces empty output.
    """
    common_counts = _select_frequent_words(counts.table, common_words).toArrow()
    common_vocab = common_counts["word"].combine_chunks()
    common_log_counts = np.append(
        np.log10(common_counts["count"].to_numpy() + smoothing), 0
    )

    def score_common_words(texts: pa.Array) -> Columns:
        words, offsets = split_lowercase_words(texts)
        indices = pc.index_in(words.dictionary, common_vocab).fill_null(-1).to_numpy()
        indices = indices[words.indices.to_numpy()]
        rare_words = words.filter(indices < 0).dictionary_decode()
        rare_words = to_list_array(rare_words, lengths_to_offsets(indices < 0)[offsets])
        return (
            np.diff(offsets),
            np.bincount(
                offsets_to_row_indices(offsets), common_log_counts[indices], len(texts)
            ),
            rare_words,
        )

    texts = deduplicate_by_id(select_texts(documents))
    ddl = "words long, log_common double, rare array<string>"
    with arrow_batch_limit(documents.sparkSession, _BLOCK_BYTES):
        partial_scores, _ = materialize_to_parquet(
            map_texts(texts, score_common_words, ddl, _BLOCK_BYTES)
        )
    log_count = log10(coalesce("count", lit(0)) + smoothing)
    rare_stats = lookup_join(
        partial_scores.selectExpr("doc_id", "explode(rare) AS word"),
        counts.table,
        "word",
    )
    rare_stats = rare_stats.groupBy("doc_id").agg(
        count_if(col("count").isNull()).alias("unknown"),
        (
            F.sum(rint(log_count * _LOG_FIXED_POINT_SCALE).cast("long"))
            / _LOG_FIXED_POINT_SCALE
        ).alias("log_rare"),
    )

    train_tokens = counts.words + counts.texts
    vocab_size = counts.distinct + (counts.texts > 0)
    num_tokens = col("words") + 1
    log_count_sum = (
        col("log_common") + col("log_rare") + math.log10(counts.texts + smoothing)
    )
    return (
        partial_scores.join(rare_stats, "doc_id", "left")
        .fillna(0, ["unknown", "log_rare"])
        .select(
            "doc_id",
            num_tokens.alias("n_tokens"),
            (num_tokens - col("unknown") - int(counts.texts == 0)).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (
                log_count_sum
                - num_tokens * math.log10(train_tokens + smoothing * (vocab_size + 1))
            ).alias("base_score"),
        )
    )


def _select_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Select at most `limit` frequent short words, using a power-of-two count threshold."""
    short_words = word_counts.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    log2_count = floor(log2("count"))
    running_total = 0
    for bucket, num_words in sorted(
        short_words.groupBy(log2_count).count().collect(), reverse=True
    ):
        running_total += num_words
        if running_total > limit:
            return short_words.filter(log2_count > bucket)
    return short_words
