"""Test unigram scores against a pure-Python reference, and check invariants of the attention language model."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import attention, language_model, queries, word_counts
from cinelake.llm.corpus import held_out, read_table
from cinelake.llm.language_model import (
    ModelSettings,
    _training_windows,
    score_texts,
    train_language_model,
)
from cinelake.llm.subwords import Subwords
from cinelake.llm.training import Adam, EmbeddingAdam, deterministic_random
from cinelake.llm.word_counts import count_words, unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_only_columns_replaced,
    is_held_out,
    split_lowercase_words,
    numbered,
    prose,
)
from tests.llm.gradients import assert_gradients_match
from tests.support import collect_sorted_tuples


def compute_reference_unigram_scores(texts, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in ([*split_lowercase_words(text), None] for text in texts):
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), pytest.approx(score, rel=1e-11)


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").filter(~held_out(10))
    return train_language_model(
        docs, count_words(docs), ModelSettings(windows_per_shard=4000)
    )


def log_probabilities(model, *sequences):
    return model.log_probabilities(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )


def test_query_word_counts_and_unigram_scores_match_reference(
    spark, corpus_dir, sample_documents
):
    texts = {doc_id: row["text"] for doc_id, row in sorted(sample_documents.items())}
    expected = compute_reference_unigram_scores(
        texts.values(),
        [text for doc_id, text in texts.items() if not is_held_out(doc_id, 10)],
    )
    actual = collect_sorted_tuples(queries.language_model_scores(spark, corpus_dir))
    assert [row[:6] for row in actual] == [
        (doc_id, is_held_out(doc_id, 10), *metrics)
        for doc_id, metrics in zip(texts, expected)
    ]
    assert all(-math.inf < row[6] < 0 for row in actual)


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_unigram_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(
    odd_docs, broadcast_words
):
    docs = odd_docs.withColumn("original", odd_docs.text)
    scored_df = unigram_scores(
        docs, count_words(docs.filter("doc_id != 8")), broadcast_words=broadcast_words
    )
    assert_only_columns_replaced(scored_df, "n_tokens")
    rows = scored_df.collect()
    training_texts = [
        text for doc_id, text, *_ in EDGE_CASE_DOCUMENTS if doc_id not in (8, None)
    ]
    expected = [
        (n, n_known, score)
        for n, n_known, _, score in compute_reference_unigram_scores(
            [row.original for row in rows], training_texts
        )
    ]
    assert [
        (row.n_tokens, row.n_known, row.base_score) for row in rows
    ] == expected and len(rows) == len(EDGE_CASE_DOCUMENTS)


def test_gradients_match_finite_differences_and_scores_match_loss():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(6, 4, 5, 3, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.integers(6, size=(3, 5))
    targets = rng.integers(4, size=(3, 5))
    assert_gradients_match(attention.loss_and_gradients, weights, inputs, targets)
    loss, _ = attention.loss_and_gradients(weights, inputs, targets)
    assert attention.Predictor(weights).log_probabilities(
        inputs, targets
    ).mean() == pytest.approx(-loss)


def test_subword_ids_decode_to_normalized_text(model):
    tokenizer = model.vocabulary.splitter.subwords
    texts = [text or "" for _, text, *_ in EDGE_CASE_DOCUMENTS] + ["a   b It's"]
    ids, offsets = model.vocabulary.splitter.encode(pa.array(texts))
    for text, (*subword_ids, last_id) in zip(
        texts, np.split(ids, offsets[1:-1]), strict=True
    ):
        assert tokenizer.encoding.value.decode(subword_ids) == "".join(
            f" {word}" for word in split_lowercase_words(text)
        )
        assert last_id == tokenizer.end_of_text


def test_next_subword_probabilities_sum_to_one(model):
    vocab_ids = np.arange(len(model.vocabulary.classes))
    continuations = np.column_stack([np.full((len(vocab_ids), 2), 264), vocab_ids])
    assert np.exp(
        log_probabilities(model, *continuations)[2::3]
    ).sum() == pytest.approx(1, abs=1e-4)


def test_scores_are_causal_and_use_context_across_window_boundaries(
    model, sample_documents
):
    diverse_text = max(
        (row["text"] for row in sample_documents.values()),
        key=lambda text: len(set(text.split()[:80])),
    )
    ids = model.vocabulary.splitter.encode(pa.array([diverse_text]))[0][:200]
    boundary = 2 * model.settings.stride
    baseline = log_probabilities(model, ids)
    assert len(baseline) == 200
    for length in (1, boundary - 1, boundary, boundary + 1):
        assert log_probabilities(model, ids[::-1], ids[:length])[200:] == pytest.approx(
            baseline[:length], abs=1e-4
        )
    perturbed_ids = np.concatenate(
        [ids[: boundary - 4], ids[100:103], ids[boundary - 1 :]]
    )
    assert (
        abs(log_probabilities(model, perturbed_ids)[boundary] - baseline[boundary])
        > 1e-4
    )


def test_model_outperforms_subword_unigram_baseline_on_held_out_texts(
    model, sample_documents
):
    texts = [
        row["text"]
        for doc_id, row in sample_documents.items()
        if is_held_out(doc_id, 10)
    ]
    ids, offsets = model.vocabulary.splitter.encode(pa.array(texts))
    unigram_baseline = np.log(np.bincount(ids)[ids] / len(ids)).mean()
    assert model.log_probabilities(ids, offsets).mean() > unigram_baseline + 0.5
    assert (
        model.log_probabilities(
            np.random.default_rng(0).permutation(ids), offsets
        ).mean()
        < unigram_baseline
    )


def test_model_outperforms_word_unigram_baseline_on_held_out_texts(spark, data_root):
    scored_df = queries.language_model_scores(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    n_tokens, unigram_score, model_score = (
        scored_df.groupBy().sum("n_tokens", "base_score", "score").first()
    )
    assert model_score / n_tokens > unigram_score / n_tokens


def test_classes_and_weights_are_trained_on_all_texts_regardless_of_token_count(spark):
    docs = numbered(spark, [prose(seed, 20) for seed in range(100)])
    counts = count_words(docs)
    settings = ModelSettings(windows_per_shard=50)
    base_model, inflated_model = (
        train_language_model(docs, variant, settings)
        for variant in (counts, replace(counts, n_tokens=10**9))
    )
    assert np.array_equal(
        inflated_model.vocabulary.classes, base_model.vocabulary.classes
    )
    for name, values in base_model.weights.items():
        assert inflated_model.weights[name] == pytest.approx(values, abs=1e-5)


def test_edge_case_rows_have_finite_scores(odd_docs, model):
    scored_df = score_texts(odd_docs, model)
    assert_only_columns_replaced(scored_df, "score")
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        -math.inf < row.score < 0 for row in rows
    )
    assert all(
        (row.n_subwords == 1) == (not split_lowercase_words(row.text)) for row in rows
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_subwords))
        for row in rows
    )


def test_training_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs = numbered(spark, [prose(seed, 20) for seed in range(100)]).localCheckpoint()
    counts = count_words(docs)
    files_before = list_shuffle_files()
    train_language_model(docs, counts, ModelSettings(windows_per_shard=50))
    assert list_shuffle_files() <= files_before
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_training_windows_use_two_bytes_per_subword(spark, model):
    splitter = model.vocabulary.splitter
    text = prose(0, 40)
    packed_windows = (
        _training_windows(numbered(spark, [text, text]), splitter, 8)
        .toArrow()["window"]
        .combine_chunks()
    )
    assert packed_windows.type == pa.binary() and {
        len(window) for window in packed_windows.to_pylist()
    } == {2 * 9}
    ids, _ = splitter.encode(pa.array([text]))
    expected = {
        tuple(ids.take(range(start - 1, start + 8), mode="wrap"))
        for start in range(0, len(ids), 8)
    }
    assert sorted(map(tuple, splitter.unpacker()(packed_windows))) == sorted(expected)


@pytest.mark.parametrize("windows_per_shard", [1, 640])
def test_training_batches_windows_and_preserves_shard_assignment_and_order(
    spark, monkeypatch, windows_per_shard
):
    texts = [prose(seed % 150, 60) for seed in range(200)]
    captured_tables = []

    def capture_shards(shards_df, *args):
        captured_tables.append(shards_df.toArrow())
        return args[-2]

    monkeypatch.setattr(language_model, "_sweep", capture_shards)
    docs = numbered(spark, texts)
    settings = ModelSettings(context=4, stride=3, windows_per_shard=windows_per_shard)
    splitter = train_language_model(
        docs, count_words(docs), settings
    ).vocabulary.splitter
    windows = {
        tuple(ids.take(range(start - 1, start + 4), mode="wrap").tolist())
        for ids, _ in (splitter.encode(pa.array([text])) for text in texts)
        for start in range(0, len(ids), 4)
    }
    n_shards = -(-len(windows) // windows_per_shard)
    expected = {}
    reference_df = spark.createDataFrame(
        [(list(window),) for window in windows], "ids array<int>"
    )
    for random_key, ids in sorted(
        reference_df.select(deterministic_random("ids"), "ids").collect()
    ):
        expected.setdefault(math.floor(random_key * n_shards), []).append(ids)

    assert sum(map(len, captured_tables)) < 80 * n_shards
    batches = (
        pa.concat_tables(captured_tables)
        .sort_by([("shard", "ascending"), ("first", "ascending")])
        .to_batches(50)
    )
    actual = language_model._shard_windows(
        iter(batches), splitter.unpacker(5), n_shards
    )
    assert [shard.tolist() for shard in actual] == list(expected.values())


def test_partition_word_counts_are_complete_across_partial_aggregations(monkeypatch):
    monkeypatch.setattr(word_counts, "_CHUNKS_PER_SUM", 2)
    texts = ["", " ", *(prose(seed, 30) for seed in range(5))]
    actual = Counter()
    for words, _, counts in word_counts._count_partition_words(
        pa.record_batch({"text": [text]}) for text in texts
    ):
        actual.update(dict(zip(words.to_pylist(), counts.tolist(), strict=True)))
    assert actual == Counter(
        word for text in texts for word in split_lowercase_words(text)
    )


def test_splitter_caches_counted_words_and_tokenizes_only_cache_misses(
    spark, monkeypatch
):
    docs = numbered(spark, [prose(0, 40)])
    splitter = train_language_model(
        docs, count_words(docs), ModelSettings(n_sweeps=1)
    ).vocabulary.splitter
    texts = pa.array(
        [prose(0, 40), *(text or "" for _, text, *_ in EDGE_CASE_DOCUMENTS)]
    )
    np.testing.assert_equal(
        splitter.encode(texts), replace(splitter, remembered=None).encode(texts)
    )

    encode_calls = []
    original_encode = Subwords.encode
    monkeypatch.setattr(
        Subwords,
        "encode",
        lambda tokenizer, text: encode_calls.append(text)
        or original_encode(tokenizer, text),
    )
    splitter.encode(pa.array([f"{prose(0, 40)} unheard-of"]))
    assert encode_calls == [" unheard-of"]


def test_sparse_embedding_updates_match_dense_adam():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in attention.init_weights(60, 4, 5, 3, rng).items()
    }
    sparse_adam = EmbeddingAdam(weights)
    dense_adam = Adam(weights)
    for _ in range(300):
        inputs = rng.zipf(1.5, (2, 5)) % 60
        targets = rng.integers(4, size=(2, 5))
        sparse_adam.step(
            *attention.Backpropagation(weights).run(inputs, targets)[1:], 0.01
        )
        dense_adam.step(attention.loss_and_gradients(weights, inputs, targets)[1], 0.01)
    for name, values in weights.items():
        np.testing.assert_allclose(
            sparse_adam.weights[name], values, atol=1e-10, err_msg=name
        )


@pytest.mark.parametrize(
    ("target", "power"), [("baseline(SSE)", np.exp), ("AVX512_SKX", np.exp2)]
)
def test_cpu_dispatch_selects_fast_exponential_without_changing_outputs(
    monkeypatch, target, power
):
    rng = np.random.default_rng(0)
    weights = attention.init_weights(6, 4, 5, 3, rng)
    batch = rng.integers(6, size=(3, 5)), rng.integers(4, size=(3, 5))
    expected = attention.Predictor(weights).log_probabilities(*batch)
    monkeypatch.setattr(
        attention, "opt_func_info", lambda *_: {"exp2": {"ff": {"current": target}}}
    )
    predictor = attention.Predictor(weights)
    preactivations = np.array([[-500, -1, 0, 1e-3, 500]], np.float32)
    assert predictor.activations.power is power
    assert predictor.activations.tanh_layer(
        np.ones((1, 1), np.float32), preactivations
    ) == pytest.approx(np.tanh(preactivations), abs=1e-6)
    assert predictor.log_probabilities(*batch) == pytest.approx(expected, abs=1e-5)
    assert_gradients_match(attention.loss_and_gradients, weights, *batch)
