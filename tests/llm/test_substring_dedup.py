import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.queries import substring_dedup
from rollbook.llm.substring_dedup import (
    _find_repeated_spans,
    remove_repeated_substrings,
)
from rollbook.llm.suffixes import Minimizers, find_repeated_suffixes
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    make_edge_case_documents,
    prose,
    collect_by_key,
    read_sample_column,
)
from tests.support.tables import collect_rows


def reference_substring_dedup(texts, window):
    def hash_windows(data):
        return (hash(data[i : i + window]) for i in range(len(data) - window + 1))

    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(key for data in encoded.values() for key in hash_windows(data))
    expected = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i, key in enumerate(hash_windows(data)):
            if counts[key] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        expected[doc_id] = {
            "n_bytes": len(data),
            "spans": [
                dict(start=m.start(), end=m.end())
                for m in re.finditer(b"\1+", duplicate_mask)
            ],
            "remaining": b"".join(
                data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
            ),
        }
    return expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0 a"), min_size=30, max_size=200), st.integers(1, 30)
)
def test_repeated_suffixes_match_brute_force_counts(values, depth):
    data = bytes(values)
    starts = np.arange(len(values) - depth + 1)
    counts = Counter(data[i : i + depth] for i in starts)
    repeated = find_repeated_suffixes(
        np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), depth
    )
    assert repeated.tolist() == [i for i in starts if counts[data[i : i + depth]] > 1]


def test_sample_data_matches_reference(spark, sample_data):
    reference = reference_substring_dedup(
        read_sample_column(sample_data, "documents", "text"), 400
    )
    expected = {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["remaining"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["remaining"]).hexdigest(),
        }
        for doc_id, row in reference.items()
    }
    assert collect_by_key(substring_dedup(spark, sample_data)) == expected
    assert sum(0 < row["n_removed"] < row["n_bytes"] for row in expected.values()) > 10


def test_edge_case_documents_and_window_boundaries(spark):
    exact, short, split = (
        prose(n, 200).encode("ascii", "ignore").decode() for n in (1, 2, 3)
    )
    documents = [
        *make_edge_case_documents(),
        *enumerate(
            [f"<{exact[:400]}>", f"[{exact[:400]}]", f"<{short[:399]}>", short[:399]],
            20,
        ),
        *enumerate(
            [split[:300], split[300:600], split[:600], "b" * 400, "c" * 401], 30
        ),
    ]
    actual = collect_by_key(
        remove_repeated_substrings(
            make_documents_df(spark, documents).coalesce(1).sort("doc_id")
        )
    )
    assert actual == reference_substring_dedup(texts_by_id(documents), 400)
    assert [actual[n]["remaining"] for n in (1, 7, 11, 20, 34)] == [
        b"",
        b"",
        b"",
        b"<>",
        b"",
    ]
    assert not any(actual[doc_id]["spans"] for doc_id in (6, 22, 23, 30, 31, 32, 33))


@pytest.mark.parametrize("window, bucket_suffixes", [(1, 100), (12, 1 << 17), (40, 60)])
def test_skewed_buckets_are_processed_in_additional_passes(
    spark, window, bucket_suffixes
):
    rng, passage = random.Random(window), prose(1, 12)

    def make_noise():
        return "".join(rng.choices("abé", k=rng.randrange(60)))

    texts = [
        make_noise() + rng.choice([passage, passage, "ab" * 50, ""]) + make_noise()
        for _ in range(90)
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    result_df = remove_repeated_substrings(
        documents_df, window, bucket_suffixes=bucket_suffixes
    )
    assert collect_by_key(result_df) == reference_substring_dedup(
        dict(enumerate(texts)), window
    )


def test_duplicates_get_one_span_per_minimizer_run_regardless_of_variant_count(spark):
    text, num_copies = prose(1, 30).encode(), 20
    # Synthetic near-duplicates, each with one deliberately corrupted byte.
    variants = [text[:i] + b"#" + text[i + 1 :] for i in range(0, len(text), 3)]
    texts_df = spark.createDataFrame(
        enumerate([text] * num_copies + variants), "id long, text binary"
    )
    spans_df = _find_repeated_spans(texts_df, 40, 10, 60).filter(f"id < {num_copies}")
    ((runs, *_),) = Minimizers(40, 10).runs(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    assert spans_df.count() == num_copies * len(runs)


def test_no_documents(spark):
    assert collect_rows(remove_repeated_substrings(make_documents_df(spark, []))) == []
