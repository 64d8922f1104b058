"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cinelake.llm.arrays import CsrMatrix, softmax
from cinelake.llm.batches import (
    Columns,
    add_text_columns,
    map_batches,
    text_chunks,
    sanitized_text,
)
from cinelake.llm.words import code_points

UNDETERMINED = "und"

# Each character produces several n-grams, so use small chunks to keep the arrays in the CPU cache.
_CHUNK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``max_length`` into ``2 ** hash_bits`` buckets."""

    max_length: int = 3
    hash_bits: int = 16

    @property
    def n_buckets(self) -> int:
        return 1 << self.hash_bits

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of each n-gram. Texts are space-padded to mark the outer word boundaries."""
        points, lengths = code_points(
            pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
        )
        text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        hashes = np.zeros(len(points) + 1, np.uint32)
        rows = []
        buckets = []
        for shift in range(self.max_length):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ points[shift:]
            ) * _HASH_MULTIPLIER
            in_same_text = text_indices[shift:] == text_indices[: len(hashes)]
            rows.append(text_indices[shift:][in_same_text])
            buckets.append(hashes[in_same_text] >> (32 - self.hash_bits))
        return np.concatenate(rows), np.concatenate(buckets).view(np.int32)


@dataclass(frozen=True)
class LanguageClassifier:
    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _count_ngrams(
    labelled: DataFrame, languages: tuple[str, ...], hasher: CharNgramHasher
) -> np.ndarray:
    """Count n-grams by language and bucket over all rows, pre-aggregating each partition before the shuffle."""
    shape = (len(languages), hasher.n_buckets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for language in pc.unique(batch["language"]):
                row = totals[languages.index(language.as_py())]
                for chunk in text_chunks(
                    batch["text"].filter(pc.equal(batch["language"], language)),
                    _CHUNK_BYTES,
                ):
                    row += np.bincount(hasher.buckets(chunk)[1], minlength=len(row))
        nonzero_indices = np.flatnonzero(totals)
        yield nonzero_indices, totals.ravel()[nonzero_indices]

    summed = (
        map_batches(labelled, count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.ravel()[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return counts


def train_language_id(
    docs: DataFrame,
    label: str = "lang",
    hasher: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageClassifier:
    """Train on the n-gram counts of all documents with a non-null ``label`` and text, including duplicate rows.

    The model has at most ``max_languages`` rows of buckets (64 MB by default). More languages raise ``ValueError``.
    """
    labelled = docs.filter(col(label).isNotNull() & col("text").isNotNull())
    labelled = labelled.select(
        sanitized_text(), col(label).cast("string").alias("language")
    )
    doc_counts = dict(
        labelled.groupBy("language").count().orderBy("language").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"{label} has more than max_languages={max_languages} values")
    counts = _count_ngrams(labelled, tuple(doc_counts), hasher) + smoothing
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    n_documents = np.fromiter(doc_counts.values(), float)
    return LanguageClassifier(
        hasher,
        tuple(doc_counts),
        np.log(n_documents / n_documents.sum()),
        log_probabilities,
    )


def identify_language(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add or replace ``language`` (predicted from the full text) and ``language_score`` (its posterior probability).

    Ties go to the first language by name. Texts that are null or contain no letters get ``und`` and a score of 0,
    as do all texts if the model has no languages. Duplicate rows get identical results, and empty input produces
    an empty result.
    """
    hasher = model.grams
    log_priors = model.log_priors
    languages = model.languages
    if not languages:
        return docs.withColumns(
            {"language": lit(UNDETERMINED), "language_score": lit(0.0)}
        )
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(texts: pa.Array) -> Columns:
        counts = CsrMatrix.count(*hasher.buckets(texts), len(texts), hasher.n_buckets)
        posteriors = softmax(
            np.stack([counts.dot(row) for row in log_probs_bc.value], axis=1)
            + log_priors
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pa.array(languages).take(posteriors.argmax(axis=1))
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, posteriors.max(axis=1), 0.0
        )

    return add_text_columns(
        docs,
        predict,
        "language string, language_score double",
        chunk_bytes=_CHUNK_BYTES,
    )
