"""Score texts with a small causal self-attention language model over subword ids.

Each text is lowercased, tokenized into subwords and terminated with an end-of-text (EOT) token. The model uses a
two-level, class-based softmax (Goodman, 2001): the network predicts the class of the next subword, and the subword's
probability within that class is estimated from its frequency in the full training corpus. This gives a normalised
distribution over the full vocabulary at a fraction of the cost. The classes are learned by clustering subwords that
follow similar contexts.

Training is data-parallel with parameter averaging: in each sweep, every active shard of windows trains a local copy
of the weights, and the copies are averaged. The number of shards scales with the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, octet_length, sequence

from cinelake.llm.arrays import (
    SortedHashIndex,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from cinelake.llm.attention import Backpropagation, Predictor, init_weights
from cinelake.llm.batches import (
    Columns,
    add_text_columns,
    bytes_to_matrix,
    map_batches,
    matrix_to_bytes,
    matrix_to_lists,
    text_chunks,
    rebatch_by_group,
    sanitized_text,
)
from cinelake.llm.subword_classes import count_bigrams, fit_exchange_clustering
from cinelake.llm.subwords import WORD_PATTERN, Subwords
from cinelake.llm.training import EmbeddingAdam, Weights, deterministic_random
from cinelake.llm.word_counts import WordCounts, most_frequent_words
from cinelake.llm.words import WordSpans
from cinelake.sources.storage import stage

_WINDOWS_PER_BATCH = 64
_TRAINING_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_CLASS_CONTEXTS = 512
_SHARDS_PER_TASK = 16
_ROWS_PER_SHARD = 64
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Limits for the broadcast cache of pre-tokenized frequent words. Other words are tokenized within each task.
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_BYTES = 32

# Weights are summed in fixed point at this resolution, so the average does not depend on task order.
_WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    Each window has ``context`` subwords. The last ``stride`` are scored; the rest overlap the previous window.
    Counts and gradients cover all training texts: shards are scheduled round-robin, so every window is used within
    ``n_sweeps`` sweeps.
    """

    context: int = 32
    stride: int = 24
    width: int = 16
    n_inputs: int = 4096
    n_classes: int = 96
    windows_per_shard: int = 6_000
    n_sweeps: int = 4
    seed: int = 0


@dataclass(frozen=True)
class WordSplitter:
    """Splits words into subwords. ``opens_word`` is a mask of the word-initial ids (those with a leading space)."""

    subwords: Subwords
    opens_word: np.ndarray
    remembered: Broadcast | None = None

    @staticmethod
    def of(tokenizer: Subwords) -> WordSplitter:
        return WordSplitter(
            tokenizer,
            np.array([token.startswith(b" ") for token in tokenizer.spellings()]),
        )

    def pack(self, windows: np.ndarray) -> pa.Array:
        """Pack each row of ids into one binary value, using the smallest dtype that fits every id."""
        return matrix_to_bytes(
            windows.astype(np.min_scalar_type(self.subwords.end_of_text))
        )

    def unpacker(self, length: int | None = None) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that reverses :meth:`pack` without capturing the vocabulary in the task closure.

        If the window ``length`` is given, it can also unpack values that contain several concatenated windows.
        """
        return partial(
            bytes_to_matrix,
            dtype=np.min_scalar_type(self.subwords.end_of_text),
            width=length,
        )

    def split(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated subword ids of all words and the per-word offsets."""
        ids = self.subwords.encode(
            " ".join(["", *words.to_numpy(zero_copy_only=False)])
        )
        return ids, np.append(np.flatnonzero(self.opens_word[ids]), len(ids))

    def remembering(self, spark: SparkSession, words: pa.Array) -> WordSplitter:
        """Return an equivalent splitter with a broadcast cache of the ids for ``words``, keyed by 64-bit hash."""
        hashes, first_indices = np.unique(
            WordSpans.of(words).hashes(), return_index=True
        )
        ids, offsets = self.split(words.take(first_indices))
        cache = (
            SortedHashIndex(hashes),
            ids.astype(np.min_scalar_type(self.subwords.end_of_text)),
            offsets,
        )
        return replace(self, remembered=spark.sparkContext.broadcast(cache))

    def _split_once(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`split`, but tokenize each distinct word only once."""
        encoded = words.dictionary_encode()
        (ids, offsets), indices = (
            self.split(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        lengths = np.diff(offsets).take(indices)
        return ids.take(ranges(offsets.take(indices), lengths)), lengths_to_offsets(
            lengths
        )

    def _look_up(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`split`, but check the cache first and tokenize only the misses."""
        if self.remembered is None:
            return self._split_once(words.take(np.arange(len(words.starts))))
        hash_index, cached_ids, cached_offsets = self.remembered.value
        cache_positions = hash_index.find(words.hashes())
        misses = np.flatnonzero(cache_positions < 0)
        miss_ids, miss_offsets = self._split_once(words.take(misses))
        if len(misses) == len(cache_positions):
            return miss_ids, miss_offsets
        starts = cached_offsets.take(cache_positions)
        lengths = cached_offsets[1:].take(cache_positions) - starts
        lengths[misses] = np.diff(miss_offsets)
        ids = cached_ids.take(ranges(starts, lengths), mode="clip").astype(np.int32)
        offsets = lengths_to_offsets(lengths)
        ids[ranges(offsets.take(misses), lengths.take(misses))] = miss_ids
        return ids, offsets

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the EOT-terminated ids of all texts and their offsets. Each word is tokenized at most once."""
        words = WordSpans.of(pc.ascii_lower(texts))
        ids, word_offsets = self._look_up(words)
        offsets = word_offsets.take(words.offsets)
        return np.insert(
            ids, offsets[1:], self.subwords.end_of_text
        ), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class Vocabulary:
    """Maps each subword id to its embedding row, class and within-class log probability."""

    splitter: WordSplitter
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    settings: ModelSettings
    vocabulary: Vocabulary
    weights: Weights

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each id's natural log probability given the preceding ids in its text, left-padded with EOT."""
        context = self.settings.context
        stride = self.settings.stride
        vocabulary = self.vocabulary
        left_pad = context + 1 - stride
        lengths = np.diff(offsets)
        n_windows = -(-lengths // stride)
        layout = np.stack(
            [np.full_like(lengths, left_pad), lengths, n_windows * stride - lengths],
            axis=1,
        )
        padded = np.full(
            layout.sum(), vocabulary.splitter.subwords.end_of_text, np.int32
        )
        padded[
            np.repeat(np.tile([False, True, False], len(layout)), layout.ravel())
        ] = ids
        starts = (
            np.repeat(lengths_to_offsets(layout.sum(axis=1))[:-1], n_windows)
            + ranges(0, n_windows) * stride
        )

        predictor = Predictor(self.weights)
        windows = sliding_window_view(padded, context + 1)
        scores = np.empty((len(starts), stride), np.float32)
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = windows[starts[batch_start : batch_start + _WINDOWS_PER_BATCH]]
            inputs = vocabulary.inputs.take(batch[:, :-1])
            targets = batch[:, left_pad:]
            class_log_probs = predictor.log_probabilities(
                inputs, vocabulary.classes.take(targets)
            )
            scores[batch_start : batch_start + _WINDOWS_PER_BATCH] = (
                class_log_probs + vocabulary.log_shares.take(targets)
            )
        return scores.ravel()[
            np.repeat(np.tile([True, False], len(layout)), layout[:, 1:].ravel())
        ]


def _subword_counts(word_counts: WordCounts, splitter: WordSplitter) -> np.ndarray:
    """Count the occurrences of each subword in the corpus, tokenizing each distinct word once."""
    vocab_size = len(splitter.opens_word)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids, offsets = splitter.split(batch["word"])
            np.add.at(totals, ids, np.repeat(batch["n"].to_numpy(), np.diff(offsets)))
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_batches(
        word_counts.words.select("word", "n"), count_partition, "id long, n long"
    )
    total_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts_by_id = np.zeros(vocab_size)
    counts_by_id[total_counts["id"].to_numpy()] = total_counts["n"].to_numpy()
    counts_by_id[splitter.subwords.end_of_text] = word_counts.n_texts
    return counts_by_id


def _build_vocabulary(
    word_counts: WordCounts,
    windows: DataFrame,
    splitter: WordSplitter,
    settings: ModelSettings,
) -> Vocabulary:
    """Assign each subword to an embedding row and each row to one class.

    Rare subwords share embedding rows, with separate rows for word-initial and continuation subwords.
    """
    frequencies = _subword_counts(word_counts, splitter) + 0.01
    ranks = np.argsort(np.argsort(-frequencies, kind="stable"))
    n_shared_pairs = max(settings.n_inputs // 16, 1)
    n_dedicated = settings.n_inputs - 2 * n_shared_pairs
    embedding_rows = np.where(
        ranks < n_dedicated,
        ranks,
        n_dedicated + 2 * (ranks % n_shared_pairs) + splitter.opens_word,
    )
    bigram_counts = count_bigrams(
        windows,
        embedding_rows,
        _CLASS_CONTEXTS,
        splitter.unpacker(settings.context + 1),
    )
    class_by_row = fit_exchange_clustering(bigram_counts, settings.n_classes)
    classes = np.unique(class_by_row[embedding_rows], return_inverse=True)[1]
    in_class_log_probs = np.log(
        frequencies / np.bincount(classes, frequencies)[classes]
    ).astype(np.float32)
    return Vocabulary(
        splitter,
        embedding_rows.astype(np.int32),
        classes.astype(np.int32),
        in_class_log_probs,
    )


def _training_windows(
    docs: DataFrame, splitter: WordSplitter, context: int, windows_per_row: int = 1
) -> DataFrame:
    """Build deduplicated training windows, so duplicate texts contribute to training only once.

    Windows are sorted by a deterministic random key, ``draw``. Each output row packs ``n`` consecutive windows (at
    most ``windows_per_row``) into ``window`` and their keys into ``draws``. ``first`` and ``last`` give the key range.
    """
    unpack = splitter.unpacker()

    def extract_chunk_windows(texts: pa.Array) -> pa.Array:
        ids, offsets = splitter.encode(texts)
        n_windows = -(-np.diff(offsets) // context)
        text_offsets, text_lengths = (
            np.repeat(column, n_windows) for column in (offsets[:-1], np.diff(offsets))
        )
        starts = ranges(0, n_windows) * context
        windows = sliding_window_view(np.pad(ids, (1, context)), context + 1)[
            text_offsets + starts
        ]
        # Circular padding puts the EOT token before the start of each text and fills its last window.
        is_boundary = (starts == 0) | (starts + context > text_lengths)
        positions = starts[is_boundary, None] + np.arange(-1, context)
        windows[is_boundary] = ids.take(
            text_offsets[is_boundary, None]
            + positions % text_lengths[is_boundary, None]
        )
        return splitter.pack(windows)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            # Deduplicate within each batch so windows shared by many texts do not cause partition skew.
            packed = pa.chunked_array(
                map(extract_chunk_windows, text_chunks(batch["text"]))
            ).unique()
            yield packed, matrix_to_lists(unpack(packed).astype(np.int32))

    def deduplicate_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, _ in rebatch_by_group(batches, "draw"):
            encoded = rows["window"].dictionary_encode()
            sort_keys = np.empty(len(encoded.dictionary))
            sort_keys[encoded.indices.to_numpy()] = rows["draw"].to_numpy()
            offsets = np.append(
                np.arange(0, len(sort_keys), windows_per_row), len(sort_keys)
            )
            packed = (
                matrix_to_bytes(matrix, windows_per_row)
                for matrix in (unpack(encoded.dictionary), sort_keys[:, None])
            )
            yield *packed, sort_keys[offsets[:-1]], sort_keys[offsets[1:] - 1], np.diff(
                offsets
            )

    windows = map_batches(
        docs.select(sanitized_text()), extract_windows, "window binary, ids array<int>"
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = windows.select("window", deterministic_random("ids")).repartitionById(
        n_partitions, _range_bucket("draw", n_partitions).cast("int")
    )
    schema = "window binary, draws binary, first double, last double, n long"
    return map_batches(
        partitioned.sortWithinPartitions("draw"), deduplicate_and_pack, schema
    )


def _range_bucket(column_name: str, n_buckets: int) -> Column:
    """Map a value in [0, 1) to one of ``n_buckets`` equal-width buckets."""
    return floor(col(column_name) * n_buckets)


def _shard_windows(
    batches: Iterator[pa.RecordBatch],
    unpack: Callable[[pa.Array], np.ndarray],
    n_shards: int,
) -> Iterator[np.ndarray]:
    """Yield the windows of each non-empty ``shard``. An input row must appear once for each shard it spans."""
    for rows, offsets in rebatch_by_group(batches, "shard"):
        for shard in (rows[start:end] for start, end in pairwise(offsets)):
            sort_keys = bytes_to_matrix(shard["draws"], np.float64, 1).ravel()
            in_shard = np.floor(sort_keys * n_shards) == shard["shard"][0].as_py()
            if in_shard.any():
                yield unpack(shard["window"])[in_shard]


def _sweep(
    shards: DataFrame,
    n_shards: int,
    vocabulary: Vocabulary,
    start: Weights,
    lr_range: tuple[float, float],
) -> Weights:
    """Train a copy of the ``start`` weights on each shard and average the results.

    The learning rate decays linearly over ``lr_range``.
    """
    embedding_rows = vocabulary.inputs.astype(np.intp)
    classes = vocabulary.classes.astype(np.intp)
    unpack = vocabulary.splitter.unpacker(len(start["distance"]) + 1)

    def train_shard(windows: np.ndarray) -> np.ndarray:
        optimiser = EmbeddingAdam(start)
        batches = np.array_split(windows, -(-len(windows) // _TRAINING_BATCH_SIZE))
        network = Backpropagation(optimiser.weights)
        for batch, lr in zip(
            batches, np.linspace(*lr_range, len(batches), endpoint=False).tolist()
        ):
            _, rows, gradients = network.run(
                embedding_rows.take(batch[:, :-1]), classes.take(batch[:, 1:])
            )
            optimiser.step(rows, gradients, lr)
        flat_weights = np.concatenate(
            [values.ravel() for values in optimiser.weights.values()]
        )
        return np.rint(flat_weights / _WEIGHT_UNIT).astype(np.int64)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        weight_sums, n_replicas = 0, 0
        for windows in _shard_windows(batches, unpack, n_shards):
            weight_sums = weight_sums + train_shard(windows)
            n_replicas = n_replicas + 1
        if n_replicas:
            yield np.arange(len(weight_sums)), weight_sums, np.full(
                len(weight_sums), n_replicas
            )

    sorted_shards = shards.sortWithinPartitions("shard", "first").select(
        "shard", "window", "draws"
    )
    partial_sums = map_batches(
        sorted_shards, train_partition, "place long, units long, n_copies long"
    )
    means = partial_sums.groupBy("place").agg(
        (F.sum("units") / F.sum("n_copies") * _WEIGHT_UNIT).alias("mean")
    )
    flat_weights = (
        means.toArrow().sort_by("place")["mean"].to_numpy().astype(np.float32)
    )
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in start.values()])
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(start.items(), parts)
    }


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def train_language_model(
    docs: DataFrame,
    word_counts: WordCounts,
    settings: ModelSettings = ModelSettings(),
    tokenizer_path: str | None = None,
) -> LanguageModel:
    """Train a language model on documents and their :func:`count_words` result.

    An empty corpus gives a roughly uniform distribution over subwords.
    """
    splitter = WordSplitter.of(
        Subwords.load(docs.sparkSession, tokenizer_path, WORD_PATTERN)
    )
    with _shuffle_file_cleanup(docs.sparkSession):
        short_words = word_counts.words.filter(
            octet_length("word") <= _MAX_CACHED_WORD_BYTES
        )
        frequent_words = (
            most_frequent_words(short_words, _MAX_CACHED_WORDS)
            .select("word")
            .toArrow()["word"]
            .combine_chunks()
        )
        splitter = splitter.remembering(docs.sparkSession, frequent_words)
        windows_per_row = max(settings.windows_per_shard // _ROWS_PER_SHARD, 1)
        windows = _training_windows(docs, splitter, settings.context, windows_per_row)
        # Disable compression: packed ids compress poorly and are read on every sweep.
        windows = stage(windows, "training-windows", compression="none")
        vocabulary = _build_vocabulary(word_counts, windows, splitter, settings)
        shape = (
            settings.n_inputs,
            int(vocabulary.classes.max()) + 1,
            settings.context,
            settings.width,
        )
        weights = init_weights(*shape, np.random.default_rng(settings.seed))
        n_windows = windows.agg(F.sum("n")).first()[0] or 0
        n_shards = -(-n_windows // settings.windows_per_shard)
        shards = windows.withColumn(
            "shard",
            explode(
                sequence(
                    _range_bucket("first", n_shards), _range_bucket("last", n_shards)
                )
            ),
        )
        lr_schedule = np.linspace(_LEARNING_RATE, 0, settings.n_sweeps + 1).tolist()
        for sweep in range(settings.n_sweeps if n_shards else 0):
            n_shard_groups, parallelism = (
                min(settings.n_sweeps, n_shards),
                docs.sparkSession.sparkContext.defaultParallelism,
            )
            shards_per_sweep = -(-n_shards // n_shard_groups)
            n_partitions = min(
                shards_per_sweep, max(parallelism, shards_per_sweep // _SHARDS_PER_TASK)
            )
            active_shards = shards.filter(
                col("shard") % n_shard_groups == sweep % n_shard_groups
            )
            partitioned = active_shards.repartitionById(
                n_partitions, (col("shard") / n_shard_groups).cast("int")
            )
            weights = _sweep(
                partitioned,
                n_shards,
                vocabulary,
                weights,
                (lr_schedule[sweep], lr_schedule[sweep + 1]),
            )
    return LanguageModel(settings, vocabulary, weights)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text), ``n_subwords`` and per-subword ``perplexity``.

    Windows overlap, but each subword is scored exactly once. A null or empty text is scored as a single EOT token.
    Existing columns with these names are overwritten. Duplicate rows get the same results up to rounding error, and
    empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> Columns:
        ids, offsets = model.vocabulary.splitter.encode(texts)
        text_log_probs = segment_sums(
            model.log_probabilities(ids, offsets), offsets, np.float64
        )
        return (
            text_log_probs / np.log(10),
            np.diff(offsets),
            np.exp(-text_log_probs / np.diff(offsets)),
        )

    return add_text_columns(
        docs, score_batch, "score double, n_subwords long, perplexity double"
    )
