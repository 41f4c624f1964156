import itertools

import numpy as np
import pytest

from rollbook.llm.crf import forward_backward
from rollbook.llm.quality import fit_quality, score_quality
from rollbook.llm.queries import quality_scores
from rollbook.sources.literals import literal_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    collect_by_key,
    read_sample_column,
)
from tests.support.tables import collect_rows


def make_labels_df(spark, rows):
    return literal_rows(spark, "doc_id long, quality int", rows)


def junk(seed, words):
    """Generate low-quality text by deliberately corrupting prose."""
    return prose(seed, words).upper().replace(" ", " #~ ")


@pytest.fixture(scope="module")
def model(spark):
    documents = [(n, (prose if n % 4 else junk)(n, 120)) for n in range(100, 300)]
    labels = [(n, int(n % 4 > 0)) for n in range(100, 310)] + [
        (6, 1),
        (7, None),
        (None, 0),
    ] * 2
    return fit_quality(
        make_documents_df(spark, documents + make_edge_case_documents()),
        make_labels_df(spark, labels),
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 3, 10, 15])
    scores = rng.normal(0, 2, 15)
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for sequence_scores in np.split(scores, offsets[1:-1]):
        labels = np.array(list(itertools.product((0, 1), repeat=len(sequence_scores))))
        weights = np.exp(
            labels @ sequence_scores + transitions[labels[:, :-1], labels[:, 1:]].sum(1)
        )
        marginals.extend(weights @ labels / weights.sum())
        np.add.at(
            transition_counts,
            (labels[:, :-1], labels[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    actual = forward_backward(scores, transitions, offsets)
    assert all(map(np.allclose, actual, (marginals, transition_counts, log_partition)))


def test_held_out_accuracy_on_sample_data(spark, larger_sample):
    predictions = collect_by_key(quality_scores(spark, larger_sample))
    labels = read_sample_column(larger_sample, "labels", "quality")
    held_out_ids = [doc_id for doc_id in labels if predictions[doc_id]["held_out"]]
    y_true, y_pred = np.array(
        [(labels[n], predictions[n]["predicted"]) for n in held_out_ids]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.98 and y_pred[y_true == 0].mean() <= 0.05


def test_lines_are_classified_and_weighted_by_length(spark, model):
    good_lines = prose(1, 300).split("\n")
    bad_lines = junk(2, 100).split("\n")
    (row,) = collect_rows(
        score_quality(
            make_documents_df(spark, [(1, "\n".join(good_lines + bad_lines))]), model
        )
    )
    assert [score > 0.5 for score in row["line_scores"]] == [True] * len(good_lines) + [
        False
    ] * len(bad_lines)
    lengths = [len(line.encode()) + 1 for line in good_lines + bad_lines]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=lengths)
    )


def test_edge_case_documents(spark, model):
    documents = [*make_edge_case_documents(), (20, "\n" * 200_000)]
    rows = collect_rows(
        score_quality(make_documents_df(spark, documents), model).drop("line_scores")
    )
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert len(rows) == len(documents) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (scores[1], scores[7]) == pytest.approx((scores[2], scores[8])) and scores[
        6
    ] > 0.9


def test_no_labels_and_no_documents(spark):
    untrained_model = fit_quality(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        score_quality(make_documents_df(spark, [(1, "a\nb")]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert (
        collect_rows(score_quality(make_documents_df(spark, []), untrained_model)) == []
    )
