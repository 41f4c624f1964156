import math

import numpy as np

from rollbook.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from rollbook.llm.embedding_dedup import find_embedding_duplicates
from rollbook.llm.queries import embedding_near_dedup
from rollbook.sources.literals import literal_rows
from tests.llm.corpora import (
    reference_components,
    collect_by_key,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows


def make_embeddings_df(spark, rows):
    ddl = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(literal_rows(spark, ddl, rows))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def reference_embedding_dedup(ids, vectors, labels):
    unit_vectors = l2_normalize(np.array(vectors, float))
    labels = np.array(labels)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = reference_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return {
        vec_id: {
            "n_links": degree,
            "component_id": component_ids[vec_id],
            "kept": vec_id == component_ids[vec_id],
        }
        for vec_id, degree in zip(ids, adjacency.sum(1))
    }


def test_transform_matches_hadamard_matrix():
    matrix = np.array([[1.0]])
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]]) / math.sqrt(2)
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


def test_pairs_at_threshold_share_bucket_and_orthogonal_pairs_rarely_do():
    for dimension in (8, 64, 300):
        base, other = l2_normalize(
            np.random.default_rng(dimension).normal(size=(2, 1000, dimension))
        )
        orthogonal = l2_normalize(other - base * (base * other).sum(1, keepdims=True))
        similar = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
        base_buckets, similar_buckets, orthogonal_buckets = map(
            CrossPolytopeHash().buckets, (base, similar, orthogonal)
        )
        assert (base_buckets[:, :, None] == similar_buckets[:, None]).any((1, 2)).all()
        assert (base_buckets[:, :, None] == orthogonal_buckets[:, None]).any(
            (1, 2)
        ).mean() < 0.01


def test_sample_data_matches_brute_force(spark, sample_data):
    vectors, labels = (
        read_sample_column(sample_data, "embeddings", c) for c in ("embedding", "label")
    )
    expected = reference_embedding_dedup(
        list(vectors), list(vectors.values()), list(labels.values())
    )
    assert (
        collect_by_key(embedding_near_dedup(spark, sample_data), "vec_id") == expected
    )


def test_dense_and_sparse_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster_specs = (
        (150, 0.01),
        (150, 0.1),
        (150, 0.15),
        (40, 0.0),
        (5, 0.1),
        (100, 5.0),
    )
    vectors = np.vstack(
        [rng.normal(size=48) + rng.normal(0, std, (n, 48)) for n, std in cluster_specs]
    )
    vectors = np.vstack(
        [vectors, vectors[::7], rng.normal(0, 0.1, (60, 48)).cumsum(0) + 1]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.2).tolist()
    rows = zip(ids, vectors.tolist(), map(int, labels))
    result = find_embedding_duplicates(make_embeddings_df(spark, rows), block_rows=32)
    assert collect_by_key(result, "vec_id") == reference_embedding_dedup(
        ids, vectors, labels
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
    ]
    rows += [
        (24, [-1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
    ]
    rows += [
        (31, [1.0, -0.0], 1),
        (32, [1e300, 1e298], 1),
        (33, [1e-300, 0.0], 1),
        (33, None, 1),
    ]
    singleton_ids = [*range(12), 20, 21, 22, 23, 24]
    expected = {
        n: {"n_links": 0, "component_id": n, "kept": True} for n in singleton_ids
    }
    expected |= {
        n: {"n_links": 3, "component_id": 30, "kept": n == 30} for n in range(30, 34)
    }
    assert (
        collect_by_key(
            find_embedding_duplicates(make_embeddings_df(spark, rows)), "vec_id"
        )
        == expected
    )


def test_empty_input(spark):
    assert collect_rows(find_embedding_duplicates(make_embeddings_df(spark, []))) == []
