"""Test sequence packing against a brute-force best-fit search and by decoding packed sequences back to text."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cinelake.llm import packing, queries
from cinelake.llm.packing import (
    PackingConstraints,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from cinelake.llm.subwords import Subwords
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    apply_random_edits,
    prose,
    table,
    write_corpus,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def subwords(spark):
    return Subwords.load(spark)


def assert_valid_bins(chunks, constraints):
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        assert chunk.bin_offset == sum(
            previous.n_tokens for previous in bins[chunk.bin_id]
        )
        assert chunk.bin_offset + chunk.n_tokens <= constraints.capacity
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        for column, limit in (("source", constraints.max_per_source), ("cluster", 1)):
            assert all(
                n <= limit
                for value, n in Counter(chunk[column] for chunk in bin_chunks).items()
                if value is not None
            )
    return bins


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_best_fit_selects_fullest_bin_that_satisfies_constraints(max_per_source):
    rng = random.Random(max_per_source)
    chunks = [
        (rng.randint(1, 50), rng.choice([0, 1, 1, 2, 4, 8]), 1 << rng.randrange(30))
        for _ in range(400)
    ]
    bins, expected = [], []
    for length, source, cluster in chunks:
        candidate_bins = [
            (-bin_size, bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if (bin_size := sum(chunk[0] for chunk in bin_chunks)) + length <= 50
            and (
                not source
                or [chunk[1] for chunk in bin_chunks].count(source) < max_per_source
            )
            and cluster not in [chunk[2] for chunk in bin_chunks]
        ]
        negated_size, bin_id = min(candidate_bins, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((length, source, cluster))
        expected.append((bin_id, -negated_size))
    assert (
        list(pack_best_fit(*zip(*chunks), PackingConstraints(50, max_per_source)))
        == expected
    )


def test_query_packs_all_sample_corpus_tokens_with_high_utilization(
    spark, corpus_dir, sample_documents, subwords
):
    chunks = queries.packed_sequences(spark, corpus_dir).collect()
    bins = assert_valid_bins(chunks, PackingConstraints())
    tokens_by_doc = Counter()
    for chunk in chunks:
        tokens_by_doc[chunk.doc_id] += chunk.n_tokens
    encode = subwords.encoding.value.encode_ordinary
    assert tokens_by_doc == {
        doc_id: len(encode(row["text"])) + 1 for doc_id, row in sample_documents.items()
    }
    assert tokens_by_doc.total() / (2048 * len(bins)) > 0.97


def test_query_assigns_cross_source_near_duplicates_to_separate_bins(spark, tmp_path):
    texts = [
        (doc_id, apply_random_edits(prose(0, 150), 1, doc_id)) for doc_id in (1, 2, 3)
    ]
    texts += [(None, apply_random_edits(prose(1, 150), 1, seed)) for seed in (4, 5)] + [
        (6, ""),
        (7, ""),
        (3, prose(2, 20)),
    ]
    docs = [
        make_document(doc_id, text, source=f"s{n}")
        for n, (doc_id, text) in enumerate(texts)
    ]
    packed_df = queries.packed_sequences(spark, write_corpus(tmp_path, documents=docs))
    bin_ids = [
        bin_id for _, bin_id in collect_sorted_tuples(packed_df, "source", "bin_id")
    ]
    assert len(bin_ids) == len(docs)
    assert [
        len(set(group_bin_ids))
        for group_bin_ids in (bin_ids[:3], bin_ids[3:5], bin_ids[5:7])
    ] == [3, 2, 2]


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs, subwords):
    constraints = PackingConstraints(capacity=256, pieces_per_shard=100)
    packed_df = pack_documents(odd_docs, subwords, constraints)
    chunks = packed_df.orderBy("token_start").collect()
    assert_valid_bins(chunks, constraints)
    sequences = dict(
        assemble_sequences(packed_df, odd_docs, subwords, 256)
        .select("bin_id", "token_ids")
        .collect()
    )
    token_ids = defaultdict(list)
    for chunk in chunks:
        token_ids[chunk.doc_id, chunk.key, chunk.copy_no] += sequences[chunk.bin_id][
            chunk.bin_offset :
        ][: chunk.n_tokens]
    assert {tokens.pop() for tokens in token_ids.values()} == {subwords.end_of_text}
    decoded_docs = Counter(
        (doc_id, subwords.encoding.value.decode(tokens))
        for (doc_id, *_), tokens in token_ids.items()
    )
    assert decoded_docs == Counter(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )


def test_hot_key_is_spread_across_shards_regardless_of_input_partitioning(
    spark, subwords, monkeypatch
):
    monkeypatch.setattr(packing, "_COPIES_AT_ONCE", 64)
    unique_docs = [
        make_document(doc_id, prose(doc_id, 10), source=f"s{doc_id % 9}")
        for doc_id in range(1, 601)
    ]
    docs = table(spark, "documents", [make_document(0, "hot")] * 300 + unique_docs)
    constraints = PackingConstraints(128, max_per_source=2, pieces_per_shard=100)
    cluster_col = col("doc_id") % 50
    packed_df = pack_documents(docs, subwords, constraints, cluster_col)
    chunks = packed_df.collect()
    assert_valid_bins(chunks, constraints)
    assert (
        len(chunks) == 900
        and max(Counter(chunk.bin_id >> 32 for chunk in chunks).values()) < 150
    )
    assert collect_sorted_tuples(
        pack_documents(docs.repartition(5), subwords, constraints, cluster_col)
    ) == collect_sorted_tuples(packed_df)


def test_token_counts_from_distinct_words_match_encoded_lengths(subwords):
    # Synthetic test data: random sequences of words, punctuation and assorted whitespace characters.
    fragments = [
        "a",
        "word",
        "'s",
        "'",
        "42",
        "é",
        "語",
        "!",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\u00a0",
        "\u3000",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)]
    texts += ["", " ", "a ", "b", " a", "x " + "y" * 9000 + " z", prose(1, 3000), ""]
    for offset in (0, 7, len(texts) - 1):
        expected = [len(subwords.encode(text)) for text in texts[offset:]]
        assert subwords.count(pa.array(texts)[offset:]).tolist() == expected
