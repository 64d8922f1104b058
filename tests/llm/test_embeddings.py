"""Test near-duplicate vector detection against a brute-force cosine similarity matrix."""

from functools import reduce

import numpy as np
import pytest

from cinelake.llm import embeddings
from cinelake.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    probes_home_bucket,
)
from cinelake.llm.embeddings import find_near_duplicate_vectors
from tests.llm.corpora import find_connected_components, table, with_conflicting_columns
from tests.support import collect_sorted_tuples


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    columns = np.random.default_rng(0).normal(size=(16, 5))
    np.testing.assert_allclose(hadamard_transform(columns), matrix @ columns)


@pytest.mark.parametrize(
    ("n_vectors", "dimension"), [(100, 64), (50_000, 100), (5_000_000, 64)]
)
def test_lsh_has_high_recall_at_threshold_and_low_false_positive_rate(
    n_vectors, dimension
):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeHash.tuned(n_vectors, 0.93, miss_rate=1e-3, n_probes=4)
    vectors = normalize_rows(rng.normal(size=(2000, dimension)))
    left, right = (
        lsh.buckets(side, np.zeros(2000, np.int64))
        for side in (vectors, make_vectors_at_cosine(vectors, 0.93, rng))
    )

    def collision_rate(other_buckets):
        table_pairs = zip(left.swapaxes(0, 1), other_buckets.swapaxes(0, 1))
        return np.any(
            [
                probes_home_bucket(a, b) | probes_home_bucket(b, a)
                for a, b in table_pairs
            ],
            axis=0,
        ).mean()

    assert collision_rate(right) >= 0.995
    assert collision_rate(right[::-1]) <= 0.02


@pytest.mark.parametrize("block", [512, 16])
def test_neighbor_counts_and_components_match_brute_force(
    spark, like_a_cluster, configure, monkeypatch, block
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    monkeypatch.setattr(embeddings, "VECTORS_PER_BLOCK", block)
    rng = np.random.default_rng(2)
    centroids = normalize_rows(rng.normal(size=(150, 64)))
    neighbors = make_vectors_at_cosine(centroids, rng.uniform(0.9, 0.96, (150, 1)), rng)
    dense_cluster = make_vectors_at_cosine(
        centroids[[0] * 120], rng.uniform(0.92, 1, (120, 1)), rng
    )
    vectors = np.vstack(
        [centroids, 7 * neighbors, dense_cluster, centroids[[1] * 40]]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = table(
        spark,
        "embeddings",
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    assert collect_sorted_tuples(find_near_duplicate_vectors(embeddings_df)) == expected


def test_returns_one_result_per_edge_case_row(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *[(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)],
        *[(vec_id, [3.0, 4.0], None) for vec_id in (12, 13)],
        (14, [3.0, 4.0], 2),
        (15, [3.0, 4.0, 0.0], 1),
        (16, [-3.0, -4.0], 1),
        *[(20, [3.0, 4.0], 1)] * 2,
        (21, [3e300, 4e300], 1),
        (None, [3e-300, 4.1e-300], 1),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, topic int")
    )
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(embeddings_df, label_column="topic")
    ) == [
        (None, 3, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(17)],
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
    ]
