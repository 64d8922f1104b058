"""Toxicity classification using non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderators label toxic texts but rarely clean ones. Unlabelled text is a mix of both with a known toxic fraction, the
class prior, so the loss on clean texts can be estimated as the unlabelled loss minus the toxic contribution. A
flexible model can drive that estimate below zero by overfitting the labelled positives, so it is clamped at zero.

The classifier is linear over counts of words and word prefixes. The prefixes capture inflected forms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, xxhash64

from cinelake.llm.arrays import CsrMatrix, lengths_to_offsets, segment_ids, sigmoid
from cinelake.llm.batches import (
    Columns,
    add_text_columns,
    chunk_slices,
    map_batches,
    text_chunks,
    sanitized_text,
)
from cinelake.llm.training import (
    Adam,
    SampleLimits,
    sample_labelled_texts,
    sample_texts,
)
from cinelake.llm.words import TokenizedTexts, split_words
from cinelake.operators.joins import broadcast_if_small
from cinelake.sources.storage import stage
from cinelake.sources.tables import repartition_small_scan

_STEM_LENGTHS = (4, 5, 6, 7)

# Minimum log-likelihood ratio (LLR) for a term overrepresented in toxic texts to be selected as a feature.
_MIN_EVIDENCE = 2.5

# A text with no matching terms has a logit of at most -_MIN_OFFSET.
_MIN_OFFSET = 1.0

_TRAINING_STEPS = 1500
_LEARNING_RATE = 0.1

# L1 penalty: one unit of term weight adds as much risk as this many false negatives, divided by the term's LLR.
_SPARSITY = 0.5


def _extract_terms(words: TokenizedTexts) -> pa.Array:
    """Return all vocabulary words with an end marker, followed by their prefixes of each length (null if too short)."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[\p{P}\p{S}]+", ""
    )
    lengths = pc.utf8_length(normalised)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_slice_codeunits(normalised, 0, n),
            None,
        )
        for n in _STEM_LENGTHS
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(normalised, "$", ""), *stems])


def _count_terms(words: TokenizedTexts, terms: pa.Array) -> CsrMatrix:
    """Return the document-term count matrix for ``terms``."""
    term_ids = (
        pc.index_in(_extract_terms(words), terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS) + 1, -1)
        .T
    )
    terms_by_word = CsrMatrix(
        lengths_to_offsets((term_ids >= 0).sum(axis=1)),
        term_ids[term_ids >= 0],
        term_ids[term_ids >= 0],
    )
    positions = np.flatnonzero(terms_by_word.lengths[words.ids])
    matches = terms_by_word.take(words.ids[positions])
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    return CsrMatrix.count(
        text_indices[segment_ids(matches.lengths)],
        matches.columns,
        len(words.lengths),
        len(terms),
    )


def _extract_features(texts: pa.Array, terms: pa.Array) -> tuple[CsrMatrix, np.ndarray]:
    """Return square-root term counts and a log length feature, which corrects for chance matches in long texts."""
    counts, lengths = [], []
    for words in map(split_words, text_chunks(texts)):
        counts.append(_count_terms(words, terms))
        lengths.append(words.lengths)
    stacked = CsrMatrix.stack(counts)
    return replace(stacked, values=np.sqrt(stacked.values)), np.log1p(
        np.concatenate(lengths) / 200
    )


def _document_frequencies(docs: DataFrame, terms: pa.Array) -> tuple[np.ndarray, int]:
    """Return each term's document frequency and the total number of texts, weighting duplicates to count once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(len(terms) + 1)
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(batch["text"])
        ):
            term_counts = _count_terms(split_words(chunk["text"]), terms)
            weights = chunk["vote"].to_numpy()
            totals += np.append(
                np.bincount(
                    term_counts.columns,
                    np.repeat(weights, term_counts.lengths),
                    len(terms),
                ),
                weights.sum(),
            )
        yield np.flatnonzero(totals), totals[totals > 0]

    texts = repartition_small_scan(docs.select(sanitized_text())).withColumn(
        "digest", xxhash64("text")
    )
    duplicates = broadcast_if_small(
        stage(texts.groupBy("digest").count().filter("count > 1"), "repeated-texts")
    )
    weighted_df = texts.join(duplicates, "digest", "left").select(
        "text", (1 / coalesce("count", lit(1))).alias("vote")
    )
    term_totals = (
        map_batches(weighted_df, count_partition, "term long, n double")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(len(terms) + 1, np.int64)
    counts[term_totals["term"].to_numpy()] = np.rint(term_totals["n"].to_numpy())
    return counts[:-1], int(counts[-1])


def _telling_terms(
    toxic: pa.Array, docs: DataFrame, prior: float, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms significantly more frequent in toxic texts than in the corpus, and their LLR scores."""
    candidates = pa.chunked_array(
        [pc.unique(_extract_terms(split_words(chunk))) for chunk in text_chunks(toxic)]
    )
    terms = pc.unique(candidates).drop_null()
    term_id_chunks = (
        _count_terms(split_words(chunk), terms).columns for chunk in text_chunks(toxic)
    )
    toxic_freq = sum(
        np.bincount(term_ids, minlength=len(terms)) for term_ids in term_id_chunks
    )
    terms, toxic_freq = terms.filter(toxic_freq > 1), toxic_freq[toxic_freq > 1]
    corpus_freq, n_texts = _document_frequencies(docs, terms)
    expected_freq = (corpus_freq + 0.5) * len(toxic) / n_texts
    llr = toxic_freq * np.log(toxic_freq / expected_freq) - (toxic_freq - expected_freq)
    toxic_rate = prior * toxic_freq / expected_freq
    eligible_ids = np.flatnonzero(
        (llr >= _MIN_EVIDENCE) & (toxic_rate >= prior + (1 - prior) / 4)
    )
    top_ids = eligible_ids[np.argsort(-llr[eligible_ids], kind="stable")[:max_terms]]
    return terms.take(top_ids), llr[top_ids]


def non_negative_risk(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the nnPU risk under the sigmoid loss and its gradient with respect to each logit, toxic logits first.

    The estimated loss on clean texts is clamped at zero, so driving it negative does not reduce the risk.
    """
    toxic_probs = sigmoid(toxic)
    unlabelled_probs = sigmoid(unlabelled)
    clean_risk = unlabelled_probs.mean() - prior * toxic_probs.mean()
    toxic_grad = prior * toxic_probs * (1 - toxic_probs) / len(toxic)
    unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled)
    gradients = (
        [-2 * toxic_grad, unlabelled_grad]
        if clean_risk >= 0
        else [-toxic_grad, 0 * unlabelled_grad]
    )
    return prior * (1 - toxic_probs.mean()) + max(clean_risk, 0.0), np.concatenate(
        gradients
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier. Terms only raise the logit and length only lowers it, so a text with no matches is clean."""

    terms: pa.Array
    term_weights: np.ndarray
    length_weight: float
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        counts, lengths = _extract_features(texts, self.terms)
        return sigmoid(
            counts.dot(self.term_weights) - self.length_weight * lengths + self.bias
        )


def _minimise_risk(
    toxic: pa.Array,
    unlabelled: pa.Array,
    prior: float,
    terms: pa.Array,
    llr: np.ndarray,
) -> ToxicityModel:
    l1_penalties = _SPARSITY * prior / len(toxic) / llr
    counts, lengths = _extract_features(pa.concat_arrays([toxic, unlabelled]), terms)
    weights = {
        "terms": np.zeros(len(terms)),
        "length": np.zeros(1),
        "offset": np.ones(1),
    }
    optimiser = Adam(weights)
    for step in range(_TRAINING_STEPS):
        logits = (
            counts.dot(weights["terms"])
            - weights["length"] * lengths
            - weights["offset"]
        )
        _, logit_grads = non_negative_risk(
            logits[: len(toxic)], logits[len(toxic) :], prior
        )
        gradients = {
            "terms": counts.transposed_dot(logit_grads, len(terms)) + l1_penalties,
            "length": -logit_grads @ lengths,
            "offset": -logit_grads.sum(),
        }
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        for name, values in weights.items():
            np.maximum(values, _MIN_OFFSET if name == "offset" else 0, out=values)
    is_nonzero = weights["terms"] > 0
    bias = -weights["offset"].item()
    return ToxicityModel(
        terms.filter(is_nonzero),
        weights["terms"][is_nonzero],
        weights["length"].item(),
        bias,
    )


def train_toxicity(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    toxic_bound: SampleLimits = SampleLimits(3_000, 16 << 20),
    unlabelled_bound: SampleLimits = SampleLimits(10_000, 40 << 20),
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a model using documents whose ``doc_id`` is in ``positives`` as toxic, and all documents as unlabelled.

    ``prior`` is the fraction of corpus texts that are toxic. Term selection uses frequencies over all documents,
    while the weights are fitted on a sample of each set, capped by its bound. Duplicate texts count once.
    If there are no positive documents, the model scores every text as 0.
    """
    toxic = sample_labelled_texts(docs, positives.select("doc_id"), toxic_bound)[
        "text"
    ].combine_chunks()
    if not len(toxic):
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), 0.0, -np.inf)
    unlabelled = sample_texts(docs, unlabelled_bound)["text"].combine_chunks()
    return _minimise_risk(
        toxic, unlabelled, prior, *_telling_terms(toxic, docs, prior, max_terms)
    )


def train_toxicity_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train from ``(doc_id, toxic)`` labels for a random sample. Negative labels are used only to estimate the prior.

    The prior is the toxic fraction of the distinct labelled texts plus one standard error. Underestimating it causes
    false negatives, while slightly overestimating it does little harm.
    """
    is_toxic = col("toxic") == 1
    texts = docs.select("doc_id", xxhash64("text").alias("digest")).join(
        labels.select("doc_id", "toxic"), "doc_id"
    )
    n_texts, n_toxic = (
        texts.drop("doc_id").distinct().agg(count("toxic"), count_if(is_toxic)).first()
    )
    toxic_rate = n_toxic / max(n_texts, 1)
    return train_toxicity(
        docs,
        labels.filter(is_toxic),
        toxic_rate + math.sqrt(toxic_rate * (1 - toxic_rate) / max(n_texts, 1)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite ``toxicity``, a score from 0 to 1. Documents scoring at least 0.5 are considered toxic.

    The score depends only on the full text, so duplicates score the same. Null and empty texts score as short and clean.
    """
    return add_text_columns(
        docs, lambda texts: [model.scores(texts)], "toxicity double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with toxicity below ``threshold``, leaving their columns unchanged."""
    scored_df = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("toxicity") < threshold).select("row.*")
