"""A bit-level language model based on logistic context mixing (Mahoney, 2005).

Each predictor looks up a context (the preceding bytes plus the known bits of the current byte) in a
table of log odds. Spark aggregates this table over all training documents, with one row per
context. A mixer computes a weighted sum of the predictions, using a weight set selected by a gate,
and an adaptive probability map refines the result. Both are initialised for each document with
parameters fitted on the training set, then updated online after every stride of 128 to 2,048 bytes.
A score therefore depends only on the text and the model.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from rollbook.llm.arrays import to_list_array
from rollbook.llm.contexts import (
    STEPS_PER_NAT,
    Grams,
    Slots,
    build_context_table,
    count_grams,
    leave_one_out_cells,
    look_up_cells,
    find_missing_keys,
    split_by_frequency,
    with_slots,
)
from rollbook.llm.corpus import select_texts
from rollbook.llm.mixer_start import (
    CONFIDENCE_LEVELS,
    NUM_GATES,
    InitialMixerParams,
    fit_mixer_params,
    compute_gate,
)
from rollbook.llm.tasks import (
    Batches,
    Columns,
    arrow_batch_limit,
    iter_blocks,
    map_batches,
    map_texts,
)
from rollbook.sources.scratch import materialize_to_parquet

# Context length in bytes for each predictor.
DEFAULT_ORDERS = (1, 2, 3, 5)

_LANES = 32
_STRIDE, _LONGEST_STRIDE = 128, 2048
_MIXER_RATE = 0.002
_MAP_RATE = 0.004
_LARGEST_UPDATE = 0.1
# A task needs a few dozen bytes of working memory per byte of a block.
_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class ContextModel:
    """Context orders, initial mixer parameters, in-memory frequent contexts and any rare ones."""

    orders: tuple[int, ...]
    start: InitialMixerParams
    common: Slots
    rare: DataFrame | None


def fit_context_model(
    documents: DataFrame,
    orders: Iterable[int] = DEFAULT_ORDERS,
    common_contexts: int = 750_000,
) -> ContextModel:
    """Count bit occurrences per context over all texts, with A-Z lowercased, and fit the mixer.

    The model uses a 72-byte slot per distinct context. Up to `common_contexts` of the most frequent
    contexts are held in memory; this limit doesn't affect scores.

    Null text is treated as empty, and duplicate rows are counted each time. With empty input, every
    bit has probability 0.5.
    """
    orders = tuple(sorted(set(orders)))
    if len(orders) < 2 or not all(0 < order < 8 for order in orders):
        raise ValueError("at least two contexts of 1 to 7 bytes are needed")
    with arrow_batch_limit(documents.sparkSession, _BLOCK_BYTES):
        grams = count_grams(documents, orders[-1])
        table = build_context_table(grams, orders)
        initial_params = fit_mixer_params(
            leave_one_out_cells(grams, table, orders), len(orders)
        )
    return ContextModel(
        orders, initial_params, *split_by_frequency(table, common_contexts)
    )


def score_texts(documents: DataFrame, model: ContextModel) -> DataFrame:
    """Return `doc_id`, `score` (log10 probability, including the end marker) and `bits_per_byte`.

    Texts containing only frequent contexts are scored in the first pass. The rest are scored after
    a join with the slots of their rare contexts.

    Null or empty text is scored on the end marker alone, and text is never truncated. Rows are
    scored independently, so null and duplicate ids are preserved and identical texts get identical
    scores. Empty input returns an empty DataFrame.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(replace(model, rare=None))

    def score(texts: pa.Array, *rare: Slots) -> Columns:
        return compute_code_lengths(texts, model_bc.value, *rare)

    def score_or_defer(texts: pa.Array) -> Columns:
        orders = model_bc.value.orders
        common = model_bc.value.common
        grams = Grams.of(texts, orders[-1])
        cells = look_up_cells(grams.values, orders, common)
        keys, offsets = find_missing_keys(grams, cells, orders, common)
        is_ready = np.diff(offsets) == 0
        nats = _compute_text_costs(
            grams._replace(lengths=grams.lengths * is_ready),
            cells,
            model_bc.value.start,
        )
        deferred_texts = texts.take(pa.array(np.arange(len(texts)), mask=is_ready))
        return nats, grams.lengths, deferred_texts, to_list_array(keys, offsets)

    def score_deferred(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches, size=_BLOCK_BYTES):
            rare = Slots.of(*block["slots"].flatten().flatten())
            yield block["doc_id"], *score(block["text"], rare)

    texts = select_texts(documents)
    schema = "nats double, bytes long"
    with arrow_batch_limit(documents.sparkSession, _BLOCK_BYTES):
        if model.rare is None:
            costs, _ = materialize_to_parquet(
                map_texts(texts, score, schema, _BLOCK_BYTES)
            )
        else:
            first_pass_schema = f"{schema}, text string, keys array<long>"
            first_pass = map_texts(
                texts, score_or_defer, first_pass_schema, _BLOCK_BYTES
            )
            first_pass, _ = materialize_to_parquet(
                first_pass.withColumn("part", monotonically_increasing_id())
            )
            deferred = with_slots(first_pass.filter("text IS NOT NULL"), model.rare)
            costs, _ = materialize_to_parquet(
                map_batches(deferred, score_deferred, f"doc_id long, {schema}")
            )
            costs = costs.union(
                first_pass.filter("size(keys) = 0").select(costs.columns)
            )
    return costs.selectExpr(
        "doc_id", "-nats / ln(10) AS score", "nats / ln(2) / bytes AS bits_per_byte"
    )


def compute_code_lengths(
    texts: pa.Array, model: ContextModel, *rare: Slots
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in nats and its byte count, including the end marker.

    `rare` supplies the slots for the rare contexts in the texts.
    """
    if model.rare is not None and not rare:
        raise ValueError("the model's rare contexts aren't in memory; use score_texts")
    grams = Grams.of(texts, model.orders[-1])
    cells = look_up_cells(grams.values, model.orders, model.common, *rare)
    return _compute_text_costs(grams, cells, model.start), grams.lengths


def _compute_text_costs(
    grams: Grams, cells: np.ndarray, start: InitialMixerParams
) -> np.ndarray:
    """Compute each text's code length in nats from the cells of the distinct n-grams."""
    _, gram_indices, starts, lengths = grams
    # Batch texts of similar length together, one per lane.
    sort_order = np.argsort(-lengths)
    nats = np.zeros(len(lengths))
    for batch_start in range(0, len(lengths), _LANES):
        lanes = sort_order[batch_start : batch_start + _LANES]
        mixer, offset = _OnlineMixer(start, len(lanes)), 0
        while len(lanes := lanes[lengths[lanes] > offset]):
            positions = offset + np.arange(
                np.clip(offset // 8, _STRIDE, _LONGEST_STRIDE)
            )
            stride_indices = gram_indices.take(
                starts[lanes, None] + positions, mode="clip"
            )
            costs = mixer.step(
                cells.take(stride_indices, axis=0).transpose(2, 3, 0, 1).copy()
            )
            nats[lanes] += (costs * (positions < lengths[lanes, None])).sum(
                1, np.float64
            )
            offset += len(positions)
    return nats


class _OnlineMixer:
    """Mixer weights and adaptive probability maps for a batch of documents, one per lane.

    The weight set depends on which nibble is being predicted and on whether the two longest
    contexts meet the support threshold.
    """

    def __init__(self, start: InitialMixerParams, num_lanes: int):
        # Axes: (predictor, nibble, lane, gate, bit).
        self._weights = start.weights.astype(np.float32)[:, :, None].repeat(
            num_lanes, axis=2
        )
        self._first_sets = np.arange(2 * num_lanes).reshape(2, num_lanes, 1) * NUM_GATES
        self._corrections = np.tile(start.corrections.astype(np.float32), num_lanes)

    def step(self, cells: np.ndarray) -> np.ndarray:
        """Predict one stride of bytes for the leading active lanes, then update the parameters.

        `cells` has axes (predictor, nibble, lane, byte) and is modified in place. Returns each
        byte's code length in nats.
        """
        num_predictors, _, num_lanes, stride = cells.shape
        gate = compute_gate(cells)
        cells &= ~np.uint32(1)
        inputs = cells.view(np.int8).reshape(*cells.shape, 4).astype(np.float32)
        weight_indices = self._first_sets[:, :num_lanes] + gate
        weights = self._weights.reshape(num_predictors, -1, 4).take(
            weight_indices, axis=1
        )
        logits = np.einsum("p...,p...->...", inputs, weights)
        logits *= 1 / STEPS_PER_NAT

        # The map is an odd function, so the odds of the two values of a bit stay reciprocal.
        sign = np.sign(logits)
        level = np.floor(abs(logits).clip(0, CONFIDENCE_LEVELS - 1))
        level += (
            np.arange(num_lanes, dtype=np.float32).reshape(-1, 1, 1) * CONFIDENCE_LEVELS
        )
        level = level.astype(np.intp)
        logits += sign * self._corrections.take(level)
        inverse_odds = np.exp(
            np.negative(logits, out=logits).clip(-30, 30, out=logits), out=logits
        )
        error = inverse_odds / (1 + inverse_odds)

        rate_scale = _STRIDE / stride
        gate_one_hot = (
            gate[:, :, None] == np.arange(NUM_GATES, dtype=np.uint8)[:, None]
        ).astype(np.float32)
        gradients = gate_one_hot @ np.multiply(inputs, error, out=inputs)
        self._weights[:, :, :num_lanes] += _clip_update(
            _MIXER_RATE * rate_scale / STEPS_PER_NAT * gradients
        )
        gradients = np.zeros_like(self._corrections)
        np.add.at(gradients, level.ravel(), np.multiply(sign, error, out=sign).ravel())
        self._corrections += _clip_update(_MAP_RATE * rate_scale * gradients)
        costs = np.add(*np.log1p(inverse_odds, out=inverse_odds))
        return costs[..., 0] + costs[..., 1] + costs[..., 2] + costs[..., 3]


def _clip_update(update: np.ndarray) -> np.ndarray:
    return update.clip(-_LARGEST_UPDATE, _LARGEST_UPDATE)
