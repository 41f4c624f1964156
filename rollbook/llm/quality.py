"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Features describe a line's structure rather than its vocabulary, so they transfer across languages.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    split_lowercase_words,
    offsets_to_row_indices,
    run_start_mask,
    splitmix64,
)
from rollbook.llm.corpus import select_texts
from rollbook.llm.crf import ChainModel, fit_chain
from rollbook.llm.tasks import Batches, Columns, iter_blocks, map_batches, map_texts
from rollbook.llm.training import hash_sample, labelled_sample

_BYTE_KINDS = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".?",
    "pause": b",;:'\"()-",
    "symbol": b"",
}
_FEATURE_COUNT = len(_BYTE_KINDS) + 9
_SHORT_WORD_BYTES = 3
_EXCERPT_LINES = 16


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 10_000,
    penalty: float = 0.1,
) -> ChainModel:
    """Fit the quality model on at most `max_rows` labelled documents, sampled by id hash.

    Documents are split into excerpts of up to 16 lines, and the features of at most `max_rows`
    excerpts are collected to the driver. Each line inherits its document's label. Each training
    chain concatenates two unrelated excerpts so that the model also sees label transitions. Null
    labels are ignored. With no training examples, every text scores 0.5.
    """

    def extract_excerpts(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            features, _, offsets = extract_line_features(block["text"])
            doc_idx = offsets_to_row_indices(offsets)
            line_idx = np.arange(len(doc_idx)) - offsets[doc_idx]
            starts = np.flatnonzero(line_idx % _EXCERPT_LINES == 0)
            packed = to_binary_array(
                features.ravel(), np.append(starts, len(doc_idx)) * _FEATURE_COUNT
            )
            yield *block.select(["doc_id", "label"]).take(
                doc_idx[starts]
            ).columns, line_idx[starts], packed

    sample = labelled_sample(documents, labels, label_col, max_rows)
    excerpts = map_batches(
        sample,
        extract_excerpts,
        "doc_id long, label boolean, line long, features binary",
    )
    table = hash_sample(excerpts, ["doc_id", "line"], max_rows).toArrow()
    doc_ids, start_lines = (
        table[name].to_numpy().view(np.uint64) for name in ("doc_id", "line")
    )
    table = table.take(np.argsort(splitmix64(splitmix64(doc_ids) + start_lines)))

    data, offsets = flatten_bytes(table["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, _FEATURE_COUNT)
    offsets = offsets // (features.itemsize * _FEATURE_COUNT)
    targets = np.repeat(table["label"].to_numpy().astype(np.int64), np.diff(offsets))
    return fit_chain(
        features.astype(float), targets, np.append(offsets[:-1:2], offsets[-1]), penalty
    )


def score_quality(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Return `doc_id`, `score` and `line_scores` for every row.

    A line's score is its marginal probability of being good, computed with forward-backward. The
    document score is the mean line score, weighted by line length in bytes including the newline.

    A null or empty text is treated as one empty line, and a long text is scored as a single chain.
    Rows are scored independently, so null and duplicate ids pass through and identical texts get
    the same score. Empty input returns no rows.
    """

    def score_block(texts: pa.Array) -> Columns:
        features, lengths, offsets = extract_line_features(texts)
        line_scores = model.marginals(features, offsets)
        doc_idx = offsets_to_row_indices(offsets)
        scores = np.bincount(doc_idx, line_scores * (lengths + 1)) / np.bincount(
            doc_idx, lengths + 1
        )
        return scores.clip(0, 1), to_list_array(line_scores, offsets)

    return map_texts(
        select_texts(documents), score_block, "score double, line_scores array<double>"
    )


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line features, the line lengths, and each text's offset into the lines."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lines_by_text.offsets.to_numpy().astype(np.int64)
    lengths = pc.binary_length(lines).to_numpy()
    # Flag lines that duplicate an earlier line in the same document.
    line_keys = (
        offsets_to_row_indices(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False

    columns = [
        np.ones(len(lines)),
        np.log1p(lengths) / 5,
        is_duplicate,
        pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1)),
        pc.is_in(
            pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1),
            pa.array(".?!"),
        ),
        *_extract_word_features(lines),
        *np.sqrt(_count_bytes_by_kind(lines).T / np.maximum(lengths, 1)),
    ]
    return (
        np.stack([np.asarray(column, np.float32) for column in columns], 1),
        lengths,
        offsets,
    )


def _count_bytes_by_kind(lines: pa.Array) -> np.ndarray:
    """Count the bytes of each kind per line. Unlisted bytes default to the last kind."""
    kind_by_byte = np.full(256, len(_BYTE_KINDS) - 1, np.uint8)
    for kind, byte_values in enumerate(_BYTE_KINDS.values()):
        kind_by_byte[list(byte_values)] = kind
    data, offsets = flatten_bytes(lines)
    flat_idx = np.repeat(np.arange(len(lines)) * len(_BYTE_KINDS), np.diff(offsets))
    flat_idx += kind_by_byte[data]
    return np.bincount(flat_idx, minlength=len(lines) * len(_BYTE_KINDS)).reshape(
        len(lines), -1
    )


def _extract_word_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute word-level features for each line.

    Returns the scaled mean log word length and the fractions of short words, repeated words and
    consecutively repeated words.
    """
    words, offsets = split_lowercase_words(lines)
    line_idx = offsets_to_row_indices(offsets)
    word_ids = words.indices.to_numpy()
    word_lengths = pc.binary_length(words.dictionary).to_numpy()
    features = (
        np.log(word_lengths)[word_ids] / 2,
        (word_lengths <= _SHORT_WORD_BYTES)[word_ids],
        ~run_start_mask(np.sort(line_idx << 32 | word_ids)),
        ~run_start_mask(line_idx, word_ids),
    )
    return [
        np.bincount(line_idx, x, len(lines)) / np.maximum(np.diff(offsets), 1)
        for x in features
    ]
