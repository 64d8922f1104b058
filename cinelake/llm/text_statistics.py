"""Per-document statistics for detecting short, symbol-heavy or repetitive text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cinelake.llm.arrays import (
    CsrMatrix,
    count_values,
    find_sorted,
    segment_ids,
    segment_sums,
)
from cinelake.llm.batches import Columns, add_text_columns
from cinelake.llm.words import hash_strings, split_words, window_hashes

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def _count_repeated_words(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_indices = segment_ids(np.diff(offsets))
    ngram_hashes = window_hashes(word_hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts] + text_indices[starts].view(np.uint64)
    distinct_keys, counts = count_values(keys)
    repeated_starts = starts[find_sorted(distinct_keys[counts > 1], keys) >= 0]
    is_covered = np.zeros(len(word_hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return segment_sums(is_covered, offsets)


def _count_duplicate_lines(lines: pa.Array, has_words: np.ndarray) -> np.ndarray:
    """Count the lines in each list that duplicate an earlier line, considering only those in the ``has_words`` mask."""
    offsets = lines.offsets.to_numpy()
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    line_counts = CsrMatrix.count(
        segment_ids(np.diff(offsets))[has_words],
        line_ids[has_words],
        len(lines),
        len(line_ids),
    )
    return segment_sums(has_words, offsets) - line_counts.lengths


def _compute_statistics(texts: pa.Array) -> Columns:
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.values)
    offsets = words.offsets[lines.offsets.to_numpy()]
    return (
        np.diff(offsets),
        segment_sums(pc.utf8_length(words.vocabulary).to_numpy()[words.ids], offsets),
        segment_sums(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN).to_numpy()[
                words.ids
            ],
            offsets,
        ),
        _count_duplicate_lines(lines, words.lengths > 0),
        _count_repeated_words(hash_strings(words.vocabulary)[words.ids], offsets),
    )


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five counts over each full text, overwriting columns of the same name. All are 0 for null or empty text.

    * ``n_words`` and ``word_chars``: words, and the code points they contain;
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``;
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    * ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence.
    """
    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return add_text_columns(docs, _compute_statistics, schema)


def is_short_or_repetitive(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Return a predicate for rows that are too short or repetitive, using only :func:`add_text_statistics` columns."""
    return (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
