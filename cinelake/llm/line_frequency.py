"""Remove boilerplate lines, such as menus and footers, that appear in many documents from the same host.

Lines are counted and filtered by 64-bit hash. The text column is shuffled once, and only if the output needs it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from cinelake.llm.arrays import lengths_to_offsets, ranges, mix_hashes, segment_sums
from cinelake.llm.batches import (
    Columns,
    add_text_columns,
    join_results,
    document_key,
    list_array,
)
from cinelake.llm.words import hash_strings, split_words
from cinelake.operators.joins import broadcast_if_small
from cinelake.sources.storage import stage

# Hash of a line with no letters or digits. These layout-only lines are neither counted nor removed.
_LAYOUT_LINE_HASH = 0


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents with too little remaining text.

    A line is boilerplate if it appears in more than ``max_share`` of its host's documents, with that document count
    clamped between ``always_allowed`` and ``max_documents``. A document with removed lines is flagged as ``depleted``
    unless it retains at least ``min_words`` words and ``min_share`` of its original word count.
    """

    max_share: float = 0.005
    always_allowed: int = 4
    max_documents: int = 1_000
    min_words: int = 10
    min_share: float = 0.3

    def allowed(self, host_doc_count: Column) -> Column:
        uncapped_limit = greatest(
            host_doc_count * self.max_share, lit(self.always_allowed)
        )
        return least(uncapped_limit, lit(self.max_documents))


def _hash_lines(texts: pa.Array) -> Columns:
    """Return each line's hash and word count. The hash ignores case, punctuation, spacing and numeric values."""
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.values)
    alphanumeric = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{M}\p{N}]+", ""
    )
    normalised = pc.replace_substring_regex(alphanumeric, r"\p{N}+", "0")
    is_nonempty = (pc.binary_length(normalised).to_numpy() > 0)[words.ids]
    offsets = lengths_to_offsets(is_nonempty)[words.offsets]
    positional_hashes = mix_hashes(
        hash_strings(normalised)[words.ids[is_nonempty]]
        + ranges(0, np.diff(offsets)).view(np.uint64)
    )
    line_hashes = segment_sums(positional_hashes, offsets, np.uint64).view(np.int64)
    return [
        list_array(values, lines.offsets.to_numpy())
        for values in (line_hashes, words.lengths)
    ]


def _hash_documents(docs: DataFrame, host: Column) -> DataFrame:
    """Return one row per distinct document with its ``key``, hashed ``host``, ``lines`` and ``line_words``."""
    keyed_docs = docs.select(
        "text", document_key(host).alias("key"), xxhash64(host).alias("host")
    )
    hashed_docs = add_text_columns(
        keyed_docs, _hash_lines, "lines array<long>, line_words array<int>"
    )
    return hashed_docs.drop("text").distinct()


def _find_frequent_lines(
    hashed_docs: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return the ``(host, line)`` hashes whose document frequency exceeds the host's limit."""
    doc_lines = hashed_docs.select(
        "host",
        explode(array_distinct(array_remove("lines", _LAYOUT_LINE_HASH))).alias("line"),
    )
    doc_frequencies = doc_lines.groupBy("host", "line").agg(
        count("*").alias("n_documents")
    )
    candidates = stage(
        doc_frequencies.filter(col("n_documents") > limits.allowed(lit(0))),
        "repeated-lines",
    )
    host_limits = stage(
        hashed_docs.groupBy("host").agg(limits.allowed(count("*")).alias("allowed")),
        "host-limits",
    )
    return (
        candidates.join(broadcast_if_small(host_limits), "host")
        .filter("n_documents > allowed")
        .select("host", "line")
    )


def _compute_line_removals(
    hashed_docs: DataFrame, frequent_lines: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Compute ``removed_lines``, ``n_words_removed`` and ``depleted`` for each document that contains boilerplate."""
    n_words = aggregate(
        "line_words", lit(0).cast("long"), lambda acc, word_count: acc + word_count
    ).alias("n_words")
    lines = hashed_docs.select(
        "key", "host", n_words, arrays_zip("lines", "line_words").alias("entries")
    )
    lines = lines.select(
        "key", "host", "n_words", posexplode("entries").alias("line_no", "entry")
    )
    matched_lines = lines.withColumn("line", col("entry.lines")).join(
        frequent_lines, ["host", "line"], "left_semi"
    )
    removals = matched_lines.groupBy("key", "n_words").agg(
        sort_array(collect_list("line_no")).alias("removed_lines"),
        F.sum("entry.line_words").alias("n_words_removed"),
    )
    n_remaining_words = col("n_words") - col("n_words_removed")
    is_depleted = (n_remaining_words < limits.min_words) | (
        n_remaining_words < limits.min_share * col("n_words")
    )
    return removals.withColumn("depleted", is_depleted).drop("n_words")


def _drop_lines(text: Column, removed_indices: Column) -> Column:
    """Remove the lines at the given indices, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return when(
        size(removed_indices) > 0,
        transform(array(split(text, "\n")), join_remaining_lines)[0],
    ).otherwise(text)


def remove_frequent_lines(
    docs: DataFrame,
    host: str | Column = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add ``clean_text``, ``removed_lines`` (zero-based indices), ``n_words_removed`` and ``depleted`` to every row.

    ``host`` is a column name or an expression, such as the host part of a URL. Null hosts are grouped together.
    A line is counted once per distinct document, identified by ``doc_id`` and text. Duplicate rows, including rows
    with the same text and no id, count once and get identical results. Lines exactly at the limit are kept.

    Null and empty texts are left unchanged and are not flagged as depleted. Existing columns with these names are
    overwritten, and empty input produces empty output.
    """
    host = col(host) if isinstance(host, str) else host
    hashed_docs = stage(_hash_documents(docs, host), "line-hashes")
    frequent_lines = broadcast_if_small(
        stage(_find_frequent_lines(hashed_docs, limits), "frequent-lines")
    )
    with_removals = join_results(
        docs,
        document_key(host),
        stage(_compute_line_removals(hashed_docs, frequent_lines, limits), "removals"),
    )
    defaults = {
        "removed_lines": array().cast("array<int>"),
        "n_words_removed": lit(0),
        "depleted": lit(False),
    }
    with_removals = with_removals.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )
    return with_removals.withColumn(
        "clean_text", _drop_lines(col("text"), col("removed_lines"))
    )
