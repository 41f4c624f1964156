import math
import random
import string
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import context_mixing
from rollbook.llm.context_mixing import (
    compute_code_lengths,
    fit_context_model,
    score_texts,
)
from rollbook.llm.contexts import look_up_cells, build_byte_windows
from rollbook.llm.mixer_start import default_mixer_params
from rollbook.llm.queries import language_model_scores
from rollbook.llm.unigram import count_words, score_words
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    make_edge_case_documents,
    prose,
    collect_by_key,
    read_sample_column,
)
from tests.support.tables import assert_same_rows, collect_rows

SMALL_CONTEXTS = (1, 2, 4)
TRAINING_DOCUMENTS = [(doc_id, prose(doc_id, 200)) for doc_id in range(100, 200)] + [
    (None, None)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        make_documents_df(spark, TRAINING_DOCUMENTS), SMALL_CONTEXTS
    )


def reference_unigram_scores(texts, training_texts):
    def tokenize(text):
        return [*text.encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return {
        doc_id: {
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": counts.total(),
            "base_score": pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokenize(text)
                ),
                abs=1e-5,
            ),
        }
        for doc_id, text in texts.items()
    }


def test_sample_data_scores_match_reference_and_beat_zlib(spark, sample_data):
    texts = read_sample_column(sample_data, "documents", "text")
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    actual = collect_by_key(language_model_scores(spark, sample_data))
    assert {doc_id for doc_id, row in actual.items() if row.pop("held_out")} == held_out
    bits = {doc_id: -row.pop("score") * math.log2(10) for doc_id, row in actual.items()}
    for doc_id, row in actual.items():
        length = len(texts[doc_id].encode()) + 1
        assert row.pop("bits_per_byte") == pytest.approx(bits[doc_id] / length)
    assert actual == reference_unigram_scores(
        texts, [texts[doc_id] for doc_id in texts.keys() - held_out]
    )
    zlib_bits = sum(
        8 * len(zlib.compress(texts[doc_id].encode().lower())) for doc_id in held_out
    )
    assert sum(bits[doc_id] for doc_id in held_out) < 0.85 * zlib_bits


def test_rare_word_join_matches_reference(spark):
    counts = count_words(make_documents_df(spark, TRAINING_DOCUMENTS))
    actual = collect_by_key(
        score_words(
            make_documents_df(spark, make_edge_case_documents()),
            counts,
            common_words=200,
        )
    )
    assert actual == reference_unigram_scores(
        texts_by_id(make_edge_case_documents()),
        [text or "" for _, text in TRAINING_DOCUMENTS],
    )


def test_unseen_contexts_do_not_collide_with_trained_contexts(spark):
    # Random text with enough distinct contexts to cause collisions in a fixed-size hash table.
    noise = "".join(random.Random(1).choices(string.ascii_lowercase, k=200_000))
    fitted = fit_context_model(make_documents_df(spark, [(1, noise)]))
    actual = collect_by_key(
        score_texts(
            make_documents_df(spark, [(1, "0"), (2, "0" + string.digits * 10)]), fitted
        )
    )
    assert (actual[1]["score"] - actual[2]["score"]) * math.log2(10) == pytest.approx(
        8 * 100
    )


def test_each_context_has_unique_key(spark):
    contexts = set()
    for _, text in TRAINING_DOCUMENTS:
        padded = b"\xff" * 7 + (text or "").encode().lower() + b"\xff"
        for pos in range(7, len(padded)):
            for context in (padded[pos - 1 : pos], padded[pos - 7 : pos]):
                contexts |= {(context, None), (context, padded[pos] >> 4)}
    fitted = fit_context_model(
        make_documents_df(spark, TRAINING_DOCUMENTS), (1, 7), common_contexts=500
    )
    assert 0 < len(fitted.common.keys) <= 500
    assert len(fitted.common.keys) + fitted.rare.count() == len(contexts)


@pytest.mark.parametrize("common_contexts", [0, 3000])
def test_rare_context_join_matches_in_memory_lookup(
    spark, model, monkeypatch, common_contexts
):
    monkeypatch.setattr(context_mixing, "_BLOCK_BYTES", 5000)
    split_model = fit_context_model(
        make_documents_df(spark, TRAINING_DOCUMENTS), SMALL_CONTEXTS, common_contexts
    )
    assert model.rare is None and split_model.rare.count()
    documents = make_documents_df(
        spark, make_edge_case_documents() + TRAINING_DOCUMENTS
    )
    assert_same_rows(
        score_texts(documents, split_model), collect_rows(score_texts(documents, model))
    )
    assert collect_rows(score_texts(make_documents_df(spark, []), split_model)) == []


def test_large_partition_is_scored_in_small_arrow_batches(spark, model, monkeypatch):
    def map_with_size_check(df, func, schema):
        def check_batch_size(batch):
            assert batch.nbytes < 3 << 20
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    documents = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a b ', 1000) text"
    )
    original_map_in_arrow = type(documents).mapInArrow
    original_value = spark.conf.get(conf_key)
    monkeypatch.setattr(type(documents), "mapInArrow", map_with_size_check)
    scores = [row["score"] for row in collect_rows(score_texts(documents, model))]
    (nats,), _ = compute_code_lengths(pa.array(["a b " * 1000]), model)
    assert scores == pytest.approx([-nats / math.log(10)] * 1000)
    assert spark.conf.get(conf_key) == original_value


def test_next_byte_probabilities_sum_to_one(model):
    def compute_costs_after_warmup(next_windows):
        mixer = context_mixing._OnlineMixer(model.start, len(next_windows))
        for stride in (np.tile(windows[:128], (len(next_windows), 1)), next_windows):
            cells = look_up_cells(stride.ravel(), model.orders, model.common)
            costs = mixer.step(
                cells.reshape(*stride.shape, -1, 2).transpose(2, 3, 0, 1).copy()
            )
        return costs.sum(1)

    windows, _, _ = build_byte_windows(pa.array([prose(1, 40)]))
    candidates = windows[128] << 8 >> 8 | np.arange(256, dtype=np.uint64) << 56
    assert np.exp(
        -compute_costs_after_warmup(candidates[:, None])
    ).sum() == pytest.approx(1, abs=1e-4)


def test_in_domain_text_has_shorter_code_length_than_shuffled_text(model):
    text = prose(1, 300)
    shuffled = "".join(random.Random(1).sample(text, len(text)))
    nats, lengths = compute_code_lengths(pa.array([text, shuffled]), model)
    assert nats[0] / lengths[0] < 2.5 * math.log(2) and nats[1] > 2 * nats[0]


def test_mixer_adapts_to_out_of_domain_text(model):
    sentence = "quick brown foxes jump over lazy dogs "
    nats, lengths = compute_code_lengths(
        pa.array([sentence * 3, sentence * 100]), model
    )
    assert nats[1] / lengths[1] < 0.9 * nats[0] / lengths[0]


def test_fitted_mixer_beats_default_on_texts_shorter_than_stride(model):
    def compute_total_cost(initial_params):
        return compute_code_lengths(texts, replace(model, start=initial_params))[
            0
        ].sum()

    texts = pa.array([prose(seed, 14) for seed in range(1000, 1500)])
    assert compute_code_lengths(texts, model)[1].max() <= context_mixing._STRIDE
    default_params = default_mixer_params(len(model.orders))
    assert compute_total_cost(model.start) < 0.99 * compute_total_cost(default_params)
    assert compute_total_cost(
        default_params._replace(weights=model.start.weights)
    ) < 0.99 * compute_total_cost(default_params)
    assert model.start.corrections.any()


def test_fitted_model_is_independent_of_partitioning(spark, model):
    refitted = fit_context_model(
        make_documents_df(spark, TRAINING_DOCUMENTS[::-1]).coalesce(1), SMALL_CONTEXTS
    )
    assert np.array_equal(refitted.common.keys, model.common.keys)
    assert np.array_equal(refitted.common.cells, model.common.cells)
    assert all(map(np.array_equal, refitted.start, model.start))


def test_edge_case_batch_scores_match_individual_scores(spark, model):
    rows = collect_rows(
        score_texts(make_documents_df(spark, make_edge_case_documents()), model)
    )
    individual_nats = [
        compute_code_lengths(pa.array([text or ""]), model)[0][0]
        for _, text in make_edge_case_documents()
    ]
    assert sorted(-row["score"] * math.log(10) for row in rows) == pytest.approx(
        sorted(individual_nats)
    )
    assert all(0 < nats < math.inf for nats in individual_nats)


def test_empty_training_set_and_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "some text")])
    untrained = fit_context_model(empty_df, SMALL_CONTEXTS)
    counts = count_words(empty_df)
    assert score_texts(single_doc_df, untrained).first().bits_per_byte == pytest.approx(
        8
    )
    assert collect_by_key(
        score_words(single_doc_df, counts)
    ) == reference_unigram_scores({1: "some text"}, [])
    assert (
        collect_rows(score_texts(empty_df, untrained))
        == collect_rows(score_words(empty_df, counts))
        == []
    )
