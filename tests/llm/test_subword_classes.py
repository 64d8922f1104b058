"""Test bigram counts against brute force, and exchange clustering for cluster recovery and local optimality."""

from itertools import pairwise, product

import numpy as np

from cinelake.llm.subword_classes import count_bigrams, fit_exchange_clustering


def log_likelihood(bigram_counts, classes):
    class_counts = np.array(
        [bigram_counts[classes == class_id].sum(axis=0) for class_id in classes]
    )
    emission_probs = bigram_counts.sum(axis=1, keepdims=True) / class_counts.sum(
        axis=1, keepdims=True
    )
    observed = bigram_counts > 0
    return bigram_counts[observed] @ np.log(
        (class_counts / bigram_counts.sum(axis=0) * emission_probs)[observed]
    )


def test_counts_bigrams_across_all_windows_and_partitions(spark):
    windows = np.random.default_rng(0).integers(20, size=(60, 5)).tolist()
    token_to_row = np.arange(20) % 7
    expected = np.zeros((7, 3))
    for prev_token, next_token in (
        pair for window in windows for pair in pairwise(window)
    ):
        expected[token_to_row[next_token], token_to_row[prev_token] % 3] += 1
    windows_df = spark.createDataFrame(
        [(window,) for window in windows], "window array<int>"
    )
    np.testing.assert_array_equal(count_bigrams(windows_df, token_to_row, 3), expected)
    np.testing.assert_array_equal(
        count_bigrams(windows_df.limit(0), token_to_row, 3), 0 * expected
    )


def test_rows_with_same_contexts_share_a_class():
    true_classes = np.repeat(np.arange(4), 10)
    bigram_counts = np.random.default_rng(1).poisson(
        np.where(true_classes[:, None] == np.arange(12) % 4, 30, 1)
    )
    classes = fit_exchange_clustering(bigram_counts, 4)
    assert len(set(classes)) == len(set(zip(true_classes, classes))) == 4


def test_clustering_converges_to_local_optimum():
    bigram_counts = np.random.default_rng(2).poisson(3, (25, 6))
    classes = fit_exchange_clustering(bigram_counts, 3, n_passes=20)
    for row, class_id in product(range(25), range(3)):
        reassigned = np.where(np.arange(25) == row, class_id, classes)
        assert (
            log_likelihood(bigram_counts, reassigned)
            <= log_likelihood(bigram_counts, classes) + 1e-9
        )


def test_classes_have_equal_size_without_bigrams():
    assert np.bincount(fit_exchange_clustering(np.zeros((12, 5)), 4)).tolist() == [
        3,
        3,
        3,
        3,
    ]
