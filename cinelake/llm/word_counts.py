"""Corpus word counts and unigram scoring of texts.

Tokens are ASCII-lowercased words plus one end-of-text token per text. The vocabulary is unbounded, so it stays a table.
The most frequent words are broadcast, which also removes the hot keys from the join that looks up the remaining words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, log10, log2

from cinelake.llm.arrays import SortedHashIndex, segment_sums
from cinelake.llm.batches import (
    Columns,
    add_text_columns,
    join_results,
    chunk_slices,
    document_key,
    list_array,
    map_batches,
    text_chunks,
    sanitized_text,
)
from cinelake.llm.words import WordSpans, count_word_frequencies
from cinelake.sources.storage import stage

_CHUNKS_PER_SUM = 48


@dataclass(frozen=True)
class WordCounts:
    """A materialized table of ``word``, 64-bit ``hash`` and count ``n``, with totals including end-of-text tokens."""

    words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def _count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    chunks = (
        pc.ascii_lower(chunk)
        for batch in batches
        for chunk in text_chunks(batch["text"])
    )
    for first_chunk in chunks:
        for words, counts in count_word_frequencies(
            chain([first_chunk], islice(chunks, _CHUNKS_PER_SUM - 1))
        ):
            for chunk_slice in chunk_slices(words):
                yield words[chunk_slice], WordSpans.of(
                    words[chunk_slice]
                ).hashes().view(np.int64), counts[chunk_slice]


def count_words(docs: DataFrame) -> WordCounts:
    """Count tokens across all rows, including duplicates. A null text contributes only its end-of-text token."""
    partial_counts = map_batches(
        docs.select(sanitized_text()),
        _count_partition_words,
        "word string, hash long, n long",
    )
    # Each task has already pre-aggregated its words, so another map-side aggregation would not shrink the shuffle.
    words = stage(
        partial_counts.repartition("hash")
        .groupBy("hash", "word")
        .agg(F.sum("n").alias("n")),
        "word-counts",
    )
    n_texts = docs.count()
    n_distinct, n_words = words.agg(count("*"), F.sum("n")).first()
    return WordCounts(
        words, n_texts, (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
    )


def most_frequent_words(words: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent words, using a histogram of the counts to choose the cutoff."""
    bucket = floor(8 * log2("n")).alias("level")
    histogram = sorted(words.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff = next(
        (
            row.level
            for row, total in zip(histogram, running_totals)
            if total > max_words
        ),
        -1,
    )
    return words.filter(bucket > cutoff)


def unigram_scores(
    docs: DataFrame,
    counts: WordCounts,
    smoothing: float = 0.1,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Add or replace ``n_tokens``, ``n_known`` and ``base_score``. A null text has only its end-of-text token.

    ``base_score`` sums ``log10((count + smoothing) / (tokens + smoothing * (distinct + 1)))`` over the text's tokens,
    and ``n_known`` counts the in-vocabulary tokens. ``broadcast_words`` affects the query plan but not the result.
    """
    top_words = (
        most_frequent_words(counts.words, broadcast_words).select("hash", "n").toArrow()
    )
    top_hashes, first_indices = np.unique(
        top_words["hash"].to_numpy().view(np.uint64), return_index=True
    )
    lookup = docs.sparkSession.sparkContext.broadcast(
        (
            SortedHashIndex(top_hashes),
            np.append(
                np.log10(top_words["n"].to_numpy()[first_indices] + smoothing), 0.0
            ),
        )
    )
    end_score = np.log10(counts.n_texts + smoothing)
    end_known = counts.n_texts > 0
    log_total = np.log10(counts.n_tokens + smoothing * (counts.n_distinct + 1))

    def score_common_words(texts: pa.Array) -> Columns:
        """Score texts with the broadcast lookup, treating misses as unknown and returning their hashes to rescore."""
        words = WordSpans.of(pc.ascii_lower(texts))
        hashes, (hash_index, log_counts) = words.hashes(), lookup.value
        indices = hash_index.find(hashes)
        miss_indices = np.flatnonzero(indices < 0)
        miss_offsets = np.searchsorted(miss_indices, words.offsets)
        n_words = np.diff(words.offsets)
        n_misses = np.diff(miss_offsets)
        score = segment_sums(
            log_counts.take(indices), words.offsets, np.float64
        ) + n_misses * np.log10(smoothing)
        n_tokens = n_words + 1
        miss_hashes = list_array(hashes.take(miss_indices).view(np.int64), miss_offsets)
        return (
            n_tokens,
            n_words - n_misses + end_known,
            score + end_score - n_tokens * log_total,
            miss_hashes,
        )

    keyed_docs = docs.select("text", document_key().alias("key"))
    schema = "n_tokens long, n_known long, base_score double, others array<long>"
    partial_scores = add_text_columns(keyed_docs, score_common_words, schema).drop(
        "text"
    )
    partial_scores = stage(partial_scores.dropDuplicates(["key"]), "common-word-scores")

    rare_words = partial_scores.select("key", explode("others").alias("hash")).join(
        counts.words, "hash"
    )
    corrections = rare_words.select(
        "key", lit(0), lit(1), log10(col("n") / smoothing + 1)
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score")
    ]
    totals = (
        partial_scores.drop("others").union(corrections).groupBy("key").agg(*sum_exprs)
    )
    return join_results(docs, document_key(), stage(totals, "unigram-scores"))
