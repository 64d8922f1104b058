"""Test MinHash near-duplicate detection against exact pairwise Jaccard similarity of shingle sets."""

from itertools import combinations

import pytest

from cinelake.llm import minhash, queries
from cinelake.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_only_columns_replaced,
    apply_random_edits,
    split_lowercase_words,
    numbered,
    prose,
    find_connected_components,
)
from tests.support import collect_sorted_tuples


def cluster_by_brute_force(texts, width, threshold_percent=80):
    def extract_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        } - {()}

    def is_similar(left, right):
        if not left or 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_percent * (
            len(left) + len(right) - intersection_size
        )

    shingles = {
        doc_id: extract_shingles(split_lowercase_words(text))
        for doc_id, text in texts.items()
    }
    roots = find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def build_near_duplicate_corpus():
    """Return variants above and below the similarity threshold, a chain of edits, templated texts, and short texts."""
    original = prose(0, 150)
    edit_chain = [prose(1, 200)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    variants = [apply_random_edits(original, seed % 14, seed) for seed in range(150)]
    templated_texts = [
        f"{prose(2, 70)} {prose(100 + seed, seed)}" for seed in range(60)
    ]
    short_texts = [
        apply_random_edits(prose(3, length), n_edits, length)
        for length in range(1, 90, 3)
        for n_edits in (0, 1)
    ]
    return [
        *variants,
        *edit_chain,
        *templated_texts,
        *short_texts,
        original.upper(),
        original.replace(" ", "\n\t"),
    ]


def test_query_matches_brute_force_on_sample_corpus(
    spark, corpus_dir, sample_documents
):
    expected = cluster_by_brute_force(
        {doc_id: row["text"] for doc_id, row in sample_documents.items()}, 2
    )
    assert collect_sorted_tuples(queries.text_duplicates(spark, corpus_dir)) == expected
    assert not all(is_canonical for *_, is_canonical in expected)


@pytest.mark.parametrize(("width", "percent"), [(2, 80), (5, 60)])
def test_groups_spanning_multiple_blocks_match_brute_force(
    spark, like_a_cluster, configure, monkeypatch, width, percent
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    monkeypatch.setattr(minhash, "SKETCHES_PER_BLOCK", 8)
    monkeypatch.setattr(minhash, "SETS_PER_BLOCK", 8)
    texts = build_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        numbered(spark, texts), MinHashSettings(width, percent / 100)
    )
    assert collect_sorted_tuples(groups_df) == cluster_by_brute_force(
        dict(enumerate(texts)), width, percent
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 1))

    size_pairs = [(5, 4), (100, 80), (100, 79), (5000, 4000), (5000, 3999)]
    texts = [
        make_text(prefix, size)
        for prefix, pair in zip("abcde", size_pairs)
        for size in pair
    ]
    groups_df = near_duplicate_groups(numbered(spark, texts), MinHashSettings(2))
    assert [
        root for _, root in collect_sorted_tuples(groups_df, "doc_id", "component_id")
    ] == [0, 0, 2, 2, 4, 5, 6, 6, 8, 9]


@pytest.mark.parametrize("width", [2, 5])
def test_texts_just_over_sketch_size_match_truncated_copies_at_threshold(spark, width):
    texts = []
    for pair_id, n_shingles in enumerate([*range(65, 81)] * 25):
        words = [f"p{pair_id}w{i}" for i in range(n_shingles + width - 1)]
        texts += [" ".join(words), " ".join(words[: -(n_shingles // 5)])]
    actual = collect_sorted_tuples(
        near_duplicate_groups(numbered(spark, texts), MinHashSettings(width))
    )
    assert sum(not is_canonical for *_, is_canonical in actual) == 400
    assert actual == cluster_by_brute_force(dict(enumerate(texts)), width)


def test_returns_one_result_per_edge_case_row(odd_docs):
    actual = collect_sorted_tuples(near_duplicate_groups(odd_docs))
    assert actual[:3] == [
        (None, 0, None, True),
        (None, 26, None, True),
        (-(2**63), 26, -(2**63), True),
    ]
    assert actual[3:6] == [(1, 56, 1, True), (1, 56, 1, True), (2, 56, 1, False)]
    assert actual[6:11] == [
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (6, 1, 6, True),
        (7, 2, 7, True),
    ]
    assert actual[11:] == [
        (8, pytest.approx(59_996, abs=5), 8, True),
        (9, 1, 9, True),
        *[(10, 26, 10, True)] * 2,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, None, -(2**63), 1, *range(3, 11), 10]
    assert_only_columns_replaced(deduplicated_df)


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHashSettings(threshold=0)
