"""A toxicity classifier on character n-grams with naive Bayes features (Wang and Manning, 2012).

Each feature is an n-gram's sublinear term frequency (1 + ln n for n occurrences), scaled by its
log-count ratio between toxic and clean documents. The weights are fitted by logistic regression.

Feature contributions are additive, so enough clean text would mask any toxic content. Long texts
are therefore scored per passage and the passage odds are averaged. One clearly toxic passage then
dominates the score, but a borderline one among many clean ones doesn't.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    run_offsets,
)
from rollbook.llm.corpus import select_texts, valid_text
from rollbook.llm.tasks import (
    Batches,
    Columns,
    iter_blocks,
    map_texts,
    aggregate_striped_counts,
)
from rollbook.llm.training import labelled_sample, minimise, sigmoid
from rollbook.sources.scratch import materialize_to_parquet

_HASH_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_CHARACTERS = 1 << 16
_SAMPLE_ROWS_PER_TASK = 2000
_REST_OF_WORD = re.compile(r"\S{0,64}")
# Additive smoothing: pseudo-documents per n-gram, split in proportion to the class sizes.
_SMOOTHING = 20
_FEATURE_DTYPE = np.dtype([("column", "<u2"), ("value", "<f2")])


@dataclass
class NgramFeatures:
    """Feature extractor for a fixed set of hashed character n-grams of the given lengths."""

    lengths: Sequence[int]
    hashes: np.ndarray

    def values(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unscaled features in sparse COO format (rows, columns, values), sorted by row."""
        keys, counts = [], []
        for rows, hashes in _hash_ngrams(texts, self.lengths):
            hits = np.flatnonzero(self._wanted[hashes] & (rows >= 0))
            matched_keys = np.sort(rows[hits] << _HASH_BITS | hashes[hits])
            runs = run_offsets(matched_keys)
            keys.append(matched_keys[runs[:-1]])
            counts.append(np.diff(runs))
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        rows, hashes = np.divmod(keys, 1 << _HASH_BITS)
        values = 1 + np.log(np.bincount(inverse, np.concatenate(counts)))
        return rows, np.searchsorted(self.hashes, hashes), values

    @cached_property
    def _wanted(self) -> np.ndarray:
        mask = np.zeros(1 << _HASH_BITS, bool)
        mask[self.hashes] = True
        return mask


@dataclass
class ToxicityModel:
    """Per-feature log-count ratios and weights, and the bias (log odds with no features).

    Texts are scored in passages of up to about `passage_characters` characters.
    """

    features: NgramFeatures
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    passage_characters: int = 1 << 14


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_rows: int = 20_000,
    max_features: int = 4096,
    lengths: Sequence[int] = (3, 4, 5, 6, 7),
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train a model on at most `max_rows` labelled documents, sampled by id hash.

    N-grams are counted in Spark and the `max_features` most discriminative are selected. Only the
    sparse feature vectors are collected, to fit the weights with an L2 `penalty`. Null labels are
    ignored. With no toxic examples, the model scores every text below 0.5.
    """
    if not 0 < max_features <= 1 << 16:
        raise ValueError(
            f"max_features must be between 1 and 65536, not {max_features}"
        )
    sample, num_rows = materialize_to_parquet(
        labelled_sample(documents, labels, label_col, max_rows)
    )
    num_toxic = sample.filter("label").count()
    sample = sample.repartition(num_rows // _SAMPLE_ROWS_PER_TASK + 1)
    counts = aggregate_striped_counts(
        sample,
        lambda batches: _count_document_frequencies(batches, lengths),
        lambda total: total,
        np.zeros(2 << _HASH_BITS, np.uint32),
    )
    hashes, ratios = _select_discriminative_ngrams(
        counts.reshape(2, -1), num_rows - num_toxic, num_toxic, max_features
    )
    features = NgramFeatures(lengths, hashes)

    def extract_features(texts: pa.Array) -> Columns:
        rows, *fields = features.values(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [to_binary_array(np.rec.fromarrays(fields, _FEATURE_DTYPE), offsets)]

    table = (
        map_texts(sample, extract_features, "features binary")
        .toArrow()
        .sort_by("doc_id")
    )
    data, offsets = flatten_bytes(table["features"].combine_chunks())
    rows = offsets_to_row_indices(offsets // _FEATURE_DTYPE.itemsize)
    targets = table["label"].to_numpy()
    weights, bias = _fit_weights(
        rows, data.view(_FEATURE_DTYPE), ratios, targets, penalty
    )
    return ToxicityModel(features, ratios, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its text is toxic.

    Null or empty texts have no features and are scored from the bias alone. Long texts are not
    truncated. Rows are scored independently, so null and duplicate ids pass through, identical
    texts get the same score, and empty input produces empty output.
    """
    return map_texts(
        select_texts(documents),
        lambda texts: [_score_texts(texts, model)],
        "score double",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose `text` scores below `threshold`, preserving all columns."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = iter_blocks([pa.record_batch({"text": texts.fill_null("")})])
        return pa.array(
            np.concatenate(
                [[], *(_score_texts(block["text"], model) for block in blocks)]
            )
        )

    return documents.filter(score(valid_text()) < threshold)


def _score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    split_texts = [
        _split_passages(text, model.passage_characters) for text in texts.to_pylist()
    ]
    passages = pa.array(split_texts, pa.list_(pa.large_string()))
    offsets = passages.offsets.to_numpy()
    rows, columns, values = model.features.values(passages.flatten())
    contributions = values * (model.ratios * model.weights)[columns]
    logits = model.bias + np.bincount(rows, contributions, offsets[-1])
    return sigmoid(
        np.logaddexp.reduceat(logits, offsets[:-1]) - np.log(np.diff(offsets))
    )


def _split_passages(text: str, max_chars: int) -> list[str]:
    """Split the text into passages of similar length, moving each boundary to the end of a word."""
    num_passages = math.ceil(len(text) / max_chars)
    boundaries = [
        _REST_OF_WORD.match(text, len(text) * i // num_passages).end()
        for i in range(1, num_passages)
    ]
    return [
        text[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(text)])
    ]


def _hash_ngrams(
    texts: pa.Array, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram row indices and hashes per slice. N-grams that overrun their text get row -1.

    Texts are lowercased and padded with spaces, and ASCII punctuation is replaced with spaces.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    offsets = lengths_to_offsets(list(map(len, padded)))
    joined = "".join(padded)
    ascii_map = np.array(
        [code if chr(code).isalnum() else ord(" ") for code in range(128)], "<u4"
    )
    for start in range(0, len(joined), _SLICE_CHARACTERS):
        size = min(_SLICE_CHARACTERS, len(joined) - start)
        chunk = joined[start : start + size + max(lengths)].ljust(size + max(lengths))
        codepoints = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        codepoints = np.where(
            codepoints < 128, ascii_map[codepoints & 127], codepoints
        ).astype(np.uint64)
        rows = offsets_to_row_indices(offsets.clip(start, start + size))
        remaining = offsets[1:][rows] - np.arange(start, start + size)
        state = np.zeros(size, np.uint64)
        for length in range(1, max(lengths) + 1):
            state = (state ^ codepoints[length - 1 : length - 1 + size]) * _MULTIPLIER
            if length in lengths:
                yield np.where(remaining >= length, rows, -1), (
                    state >> 64 - _HASH_BITS
                ).view(np.int64)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _count_document_frequencies(batches: Batches, lengths: Sequence[int]) -> np.ndarray:
    """Return n-gram document frequencies for the clean class, followed by the toxic class."""
    counts = np.zeros(2 << _HASH_BITS, np.uint32)
    for block in iter_blocks(batches, size=_SLICE_CHARACTERS):
        pairs = [np.empty(0, np.int64)]
        for rows, hashes in _hash_ngrams(block["text"], lengths):
            pairs.append((rows << _HASH_BITS | hashes)[rows >= 0])
            if len(pairs) > 64:
                pairs = [_deduplicate_sorted(np.concatenate(pairs))]
        rows, hashes = np.divmod(
            _deduplicate_sorted(np.concatenate(pairs)), 1 << _HASH_BITS
        )
        classes = block["label"].cast(pa.int64()).to_numpy()
        np.add.at(counts, classes[rows] << _HASH_BITS | hashes, np.uint32(1))
    return counts


def _select_discriminative_ngrams(
    counts: np.ndarray, num_clean: int, num_toxic: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and log-count ratios of the top repeated n-grams by absolute ratio."""
    candidates = np.flatnonzero(counts.sum(0, np.uint32) > 1)
    class_sizes = np.array([[num_clean], [num_toxic]], np.float32) + 1
    rates = (
        counts[:, candidates].astype(np.float32) / class_sizes
        + _SMOOTHING / class_sizes.sum()
    )
    ratios = np.log(rates[1] / rates[0])
    top_indices = np.sort(np.argsort(-abs(ratios), kind="stable")[:max_features])
    return candidates[top_indices], ratios[top_indices].astype(float)


def _fit_weights(
    rows: np.ndarray,
    features: np.ndarray,
    ratios: np.ndarray,
    targets: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a class-balanced logistic regression, adding one empty text as a clean example."""
    targets = np.append(targets, False).astype(np.int64)
    sample_weights = (len(targets) / 2 / np.bincount(targets))[targets]
    columns = features["column"].astype(np.int64)
    scaled = features["value"] * ratios[columns]
    penalties = np.append(np.full(len(ratios), penalty), 0.01)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[-1] + np.bincount(rows, scaled * params[columns], len(targets))
        errors = sample_weights * (sigmoid(logits) - targets)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - logits * targets)
            + penalties @ params**2 / 2
        )
        gradient = np.append(
            np.bincount(columns, scaled * errors[rows], len(ratios)), errors.sum()
        )
        return loss, gradient + penalties * params

    params = minimise(objective, len(ratios) + 1)
    return params[:-1], float(params[-1])
