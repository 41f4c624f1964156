import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import near_dedup
from rollbook.llm.minhash import (
    Banding,
    CirculantMinHash,
    folded,
    parity_bitmap,
    shingle_hashes,
)
from rollbook.llm.near_dedup import find_near_duplicates
from rollbook.llm.queries import minhash_near_dedup
from rollbook.llm.tiles import assign_tiles
from rollbook.sources.literals import literal_rows
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    reference_components,
    make_edge_case_documents,
    prose,
    collect_by_key,
    read_sample_column,
)
from tests.support.tables import collect_column_by_key, collect_rows


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
    return {
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }


def reference_near_dedup(texts, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = []
    for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            edges += [(a, b)] * (
                100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
            )
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }
        for doc_id, min_id in reference_components(texts, edges).items()
    }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.text("abA \n\x0b\x1c\xa0", max_size=40), min_size=1))
def test_each_shingle_has_one_hash(texts):
    assert list(map(len, shingle_hashes(pa.array(texts), 5))) == [
        len(shingles(t)) for t in texts
    ]


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = CirculantMinHash(210)
    banding = Banding(30, 7)
    hash_sets = np.random.default_rng(1).integers(0, 2**64, (300, 200), np.uint64)
    overlapping = hash_sets[:, 15:], hash_sets[:, :185]
    left, right = (np.stack(list(map(minhash.signature, side))) for side in overlapping)
    assert abs((left == right).mean() - 0.85) < 0.01
    assert (
        abs((banding.buckets(left) == banding.buckets(right)).mean() - 0.85**7) < 0.02
    )


@settings(deadline=None)
@given(st.integers(0, 2000), st.integers(0, 600), st.integers(0, 600))
def test_bitmap_distance_never_exceeds_symmetric_difference(
    shared, left_only, right_only
):
    count = left_only + shared + right_only
    hashes = np.random.default_rng(shared).integers(0, 2**64, count, np.uint64)
    hash_sets = hashes[: left_only + shared], hashes[left_only:]
    left, right = folded(list(map(parity_bitmap, hash_sets)))
    assert np.bitwise_count(left ^ right).sum() <= left_only + right_only


def test_cross_group_pairs_are_compared_in_exactly_one_tile(spark):
    groups = {
        1: [0] * 200 + list(range(1, 30)),
        2: [0] * 50,
        3: [0, 0, 1],
        4: [0] * 30 + [1] * 30,
    }
    members = [
        (bucket, *member)
        for bucket, group_ids in groups.items()
        for member in enumerate(group_ids)
    ]
    members_df = literal_rows(spark, "bucket long, id long, group long", members)
    tiled_rows = collect_rows(assign_tiles(members_df, ["bucket"], 10))
    pair_counts = Counter()
    for a, b in itertools.combinations(tiled_rows, 2):
        opposite_sides = a["left"] and b["right"] or a["right"] and b["left"]
        same_tile = (a["bucket"], a["tile"]) == (b["bucket"], b["tile"])
        if same_tile and opposite_sides and a["group"] != b["group"]:
            pair_counts[a["bucket"], *sorted((a["id"], b["id"]))] += 1
    pairs = itertools.combinations(members, 2)
    assert pair_counts == Counter(
        (a[0], a[1], b[1]) for a, b in pairs if a[0] == b[0] and a[2] != b[2]
    )
    assert (
        max(Counter((row["bucket"], row["tile"]) for row in tiled_rows).values()) <= 40
    )


def test_sample_data_matches_all_pairs_reference(spark, sample_data):
    expected = reference_near_dedup(
        read_sample_column(sample_data, "documents", "text"), 85
    )
    assert collect_by_key(minhash_near_dedup(spark, sample_data)) == expected
    assert sum(not row["kept"] for row in expected.values()) > 50


def test_edge_case_documents(spark):
    documents = [
        *make_edge_case_documents(),
        (20, prose(6, 60_000) + " and a new ending"),
    ]
    actual = collect_by_key(find_near_duplicates(make_documents_df(spark, documents)))
    assert actual == reference_near_dedup(texts_by_id(documents), 80)
    assert [actual[doc_id]["component_id"] for doc_id in (1, 2, 3, 5, 8, 20)] == [
        1,
        2,
        3,
        4,
        7,
        6,
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [words, words[:89], words[:15:-1], words[::-1]]
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, texts))), 0.85
    )
    assert collect_column_by_key(result_df, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_skewed_buckets_preserve_borderline_matches(spark):
    rng, original = random.Random(1), prose(1, 150)
    chain = itertools.accumulate(
        [prose(2, 150), *[2] * 30], lambda text, n: apply_random_edits(text, n, rng)
    )
    texts = [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(120)]
    texts += [
        f"{prose(3, 100)} {prose(100 + n, rng.randint(3, 30))}" for n in range(80)
    ]
    texts += [*chain, *[prose(4, 50)] * 100]
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), 0.85, block_rows=16
    )
    assert collect_by_key(result_df) == reference_near_dedup(dict(enumerate(texts)), 85)


def test_tiling_finds_all_matches_without_pivot_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "_pairs_with_pivots",
        lambda _: literal_rows(spark, "a long, b long", []),
    )
    rng = random.Random(2)
    texts = [
        apply_random_edits(prose(i % 2, 200), rng.randint(1, 3), rng) for i in range(80)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), 0.85, block_rows=16
    )
    assert collect_by_key(result_df) == reference_near_dedup(dict(enumerate(texts)), 85)


def test_no_documents(spark):
    assert collect_rows(find_near_duplicates(make_documents_df(spark, []))) == []
