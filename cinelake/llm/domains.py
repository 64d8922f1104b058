"""Domain classification of texts by softmax regression, trained on a labelled table."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cinelake.llm.arrays import CsrMatrix, segment_ids, softmax
from cinelake.llm.batches import text_chunks
from cinelake.llm.training import Adam, SampleLimits, Weights, sample_labelled_texts
from cinelake.llm.words import TokenizedTexts, hash_strings, split_words

UNKNOWN_DOMAIN = "unknown"

_N_FEATURES = 1 << 14
_TRAINING_STEPS = 300
_BATCH_SIZE = 64
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 1e-4


def _extract_features(words: TokenizedTexts) -> tuple[CsrMatrix, np.ndarray]:
    """Return sparse (sqrt frequencies of hashed words and last characters) and dense (bias, repeat ratio) features."""
    forms = words.vocabulary, pc.utf8_slice_codeunits(words.vocabulary, -1)
    buckets = [
        (hash_strings(form) % _N_FEATURES).astype(np.int32)[words.ids] for form in forms
    ]
    text_indices = np.tile(segment_ids(words.lengths), len(forms))
    counts = CsrMatrix.count(
        text_indices, np.concatenate(buckets), len(words.lengths), _N_FEATURES
    )
    totals = np.maximum(2 * words.lengths, 1)
    dense = np.stack(
        [np.ones(len(totals)), (2 * words.lengths - counts.lengths) / totals], axis=1
    )
    return (
        replace(
            counts, values=np.sqrt(counts.values / np.repeat(totals, counts.lengths))
        ),
        dense,
    )


def _posteriors(weights: Weights, sparse: CsrMatrix, dense: np.ndarray) -> np.ndarray:
    return softmax(
        np.stack([sparse.dot(row) for row in weights["sparse"]], axis=1)
        + dense @ weights["dense"]
    )


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    weights: Weights

    def posteriors(self, words: TokenizedTexts) -> np.ndarray:
        """Return per-text probabilities that sum to 1, quantized to 0.001 so that similar documents get equal rows."""
        cumulative = np.rint(
            1000 * _posteriors(self.weights, *_extract_features(words)).cumsum(axis=1)
        )
        return np.diff(cumulative, axis=1, prepend=0) / 1000


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    max_domains: int = 256,
) -> DomainClassifier:
    """Train on a sample, capped by ``limits``, of the documents that have ``(doc_id, domain)`` labels.

    Null domains are ignored. If there are no labelled documents, every text is classified as ``unknown``.
    """
    valid_labels = labels.select("doc_id", col("domain").cast("string")).dropna()
    sample = sample_labelled_texts(docs, valid_labels, limits)
    names, targets = np.unique(sample["domain"].to_pylist(), return_inverse=True)
    domains = tuple(names.tolist()) or (UNKNOWN_DOMAIN,)
    if len(domains) > max_domains:
        raise ValueError(f"the labels have more than max_domains={max_domains} domains")
    weights = {
        "sparse": np.zeros((len(domains), _N_FEATURES)),
        "dense": np.zeros((2, len(domains))),
    }
    if len(domains) == 1:
        return DomainClassifier(domains, weights)

    parts = [
        _extract_features(split_words(chunk))
        for chunk in text_chunks(sample["text"].combine_chunks())
    ]
    all_sparse = CsrMatrix.stack([part[0] for part in parts])
    all_dense = np.vstack([part[1] for part in parts])
    optimiser = Adam(weights)
    for step, batch in enumerate(
        np.random.default_rng(0).integers(
            len(targets), size=(_TRAINING_STEPS, _BATCH_SIZE)
        )
    ):
        sparse, dense = all_sparse.take(batch), all_dense[batch]
        errors = (
            _posteriors(weights, sparse, dense) - np.eye(len(domains))[targets[batch]]
        ) / _BATCH_SIZE
        sparse_gradient = np.stack(
            [sparse.transposed_dot(column, _N_FEATURES) for column in errors.T]
        )
        gradients = {
            "sparse": sparse_gradient + _WEIGHT_DECAY * weights["sparse"],
            "dense": dense.T @ errors,
        }
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return DomainClassifier(domains, weights)
