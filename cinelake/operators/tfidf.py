"""TF-IDF weighting and search, using tables keyed by document and term to support any vocabulary size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, lit, log, sqrt

from cinelake.functions.text import terms
from cinelake.operators.joins import broadcast_if_small, lookup_join
from cinelake.operators.ranking import top_rows_per_group
from cinelake.sources.storage import checkpoint

# Scores are rounded to this many decimals for ranking, so floating-point summation order cannot reorder results.
_SCORE_DECIMALS = 9


def align_batches_by_id(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Rebatch input sorted by ``id`` so that no id spans multiple batches.

    Yields each batch with its distinct ids and each row's index into those ids.
    """
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        runs = pc.run_end_encode(batch["id"])
        starts = np.append(0, runs.run_ends.to_numpy()[:-1])
        carryover = [batch.slice(starts[-1])]
        if starts[-1]:
            yield batch.slice(0, starts[-1]), runs.values[:-1], np.repeat(
                np.arange(len(starts) - 1), np.diff(starts)
            )
    for batch in carryover:
        yield batch, batch["id"][:1], np.zeros(len(batch), np.int64)


def count_terms(texts: DataFrame) -> DataFrame:
    """Compute term frequencies (``id, term, tf``) from ``id, text`` rows. A document may span multiple rows.

    Tokenization runs after the shuffle to avoid shuffling individual terms. Duplicate rows are aggregated first,
    so a task receives each distinct text of a document only once, however many rows the document has.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, doc_indices in align_batches_by_id(batches):
            encoded = batch["terms"].flatten().dictionary_encode()
            row_indices = batch["terms"].value_parent_indices().to_numpy()
            n_terms = max(len(encoded.dictionary), 1)
            pairs, inverse = np.unique(
                doc_indices[row_indices] * n_terms + encoded.indices.to_numpy(),
                return_inverse=True,
            )
            tf = np.bincount(inverse, batch["count"].to_numpy()[row_indices]).astype(
                np.int64
            )
            columns = [
                ids.take(pairs // n_terms),
                encoded.dictionary.take(pairs % n_terms),
                tf,
            ]
            yield pa.record_batch(columns, ["id", "term", "tf"])

    text_counts = (
        texts.groupBy("id", "text").count().repartition("id").sortWithinPartitions("id")
    )
    tokenized = text_counts.select("id", terms(col("text")).alias("terms"), "count")
    return tokenized.mapInArrow(
        count_partition_terms, f"id {dict(texts.dtypes)['id']}, term string, tf bigint"
    )


def smoothed_idf(n_documents: int) -> Column:
    return log((1.0 + n_documents) / (1 + col("df"))) + 1


def fit_vocabulary(term_counts: DataFrame, n_documents: int) -> DataFrame:
    """Return ``term, df, n_occurrences, idf`` for every term, using smoothed inverse document frequency."""
    return (
        term_counts.groupBy("term")
        .agg(count(lit(1)).alias("df"), F.sum("tf").alias("n_occurrences"))
        .withColumn("idf", smoothed_idf(n_documents))
    )


def compute_tfidf_weights(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the vocabulary columns and ``weight``, the TF-IDF value L2-normalized per document.

    The vocabulary should be materialized. Out-of-vocabulary terms are dropped, so a saved vocabulary can
    be applied to new documents. All output rows for a document are in the same partition.
    """
    tfidf = col("tf") * col("idf")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("id")))
    return lookup_join(term_counts, vocabulary, "term", frequency="df").withColumn(
        "weight", tfidf / l2_norm
    )


def search(weights: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` documents for each distinct query as ``query_text, rank_no, id, score``.

    A document's score is the sum of its weights for the query's distinct terms.
    """
    distinct_terms = explode(array_distinct(terms(col("query_text")))).alias("term")
    query_terms = checkpoint(
        queries.select("query_text").distinct().select("query_text", distinct_terms)
    )
    scores = (
        weights.join(broadcast_if_small(query_terms), "term")
        .groupBy("query_text", "id")
        .agg(F.sum("weight").alias("score"))
    )
    top_k = top_rows_per_group(
        scores, "query_text", [F.round("score", _SCORE_DECIMALS).desc(), "id"], k
    )
    return top_k.select("query_text", "rank_no", "id", "score")
