"""Predefined queries that run each operator on a full corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    sha2,
    size,
)

from cinelake.llm import recipes
from cinelake.llm.corpus import held_out, read_documents, read_table
from cinelake.llm.embeddings import find_near_duplicate_vectors
from cinelake.llm.language_id import identify_language, train_language_id
from cinelake.llm.language_model import score_texts, train_language_model
from cinelake.llm.licenses import scan_licenses
from cinelake.llm.line_frequency import remove_frequent_lines
from cinelake.llm.minhash import (
    MinHashSettings,
    near_duplicate_clusters,
    near_duplicate_groups,
)
from cinelake.llm.mixing import document_rates, fit_mixture
from cinelake.llm.packing import document_lengths, pack_lengths
from cinelake.llm.pii import find_personal_data, format_spans
from cinelake.llm.pii_patterns import PATTERN_KINDS
from cinelake.llm.subwords import Subwords
from cinelake.llm.text_statistics import is_short_or_repetitive, add_text_statistics
from cinelake.llm.toxicity import score_toxicity
from cinelake.llm.word_counts import count_words, unigram_scores


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate matches and group, at cosine similarity >= 0.93 within the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at Jaccard similarity >= 0.8 over word bigrams."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHashSettings(shingle_words=2, threshold=0.8)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences with no repeated source or near-duplicates."""
    docs = read_documents(spark, data_dir)
    clusters = near_duplicate_clusters(
        docs, MinHashSettings(shingle_words=5, threshold=0.8)
    )
    lengths = document_lengths(docs, Subwords.load(spark)).join(clusters, "key", "left")
    return pack_lengths(
        lengths.withColumn("cluster", coalesce("component_id", "cluster"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and ``kept`` flag: false if short, repetitive or mostly source boilerplate."""
    stats_df = remove_frequent_lines(
        add_text_statistics(read_documents(spark, data_dir)), host="source"
    )
    return stats_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        is_short_or_repetitive().alias("base_failed"),
        (~is_short_or_repetitive() & ~col("depleted")).alias("kept"),
        size("removed_lines").cast("long").alias("n_lines_removed"),
        "n_words_removed",
        "depleted",
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain, sampling rate in the production mix, and number of sampled copies."""
    docs = read_documents(spark, data_dir)
    mixture = fit_mixture(
        docs, recipes.build_domain_classifier(spark, data_dir), recipes.MIX_TARGETS
    )
    rates_df = document_rates(docs, mixture)
    return rates_df.select(
        "doc_id", "source", "n_tokens", "domain", "posteriors", "rate", "n_copies"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license and its family, all detected licenses, and matched license sentences."""
    list_columns = [
        array_join(name, ",").alias(name) for name in ("licenses", "license_sentences")
    ]
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "license_family", *list_columns
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a hash of those matches, and all regex and tagger spans."""
    pii_df = find_personal_data(
        read_documents(spark, data_dir), recipes.personal_data_tagger(spark, data_dir)
    )
    kinds = col("base_spans.kind")
    counts = {
        kind: size(kinds) - size(array_remove(kinds, kind)) for kind in PATTERN_KINDS
    }
    return pii_df.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (size("spans") - size("base_spans")).cast("long").alias("n_added"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. Texts and labels in the 20% holdout are excluded from training."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir), recipes.build_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        held_out(recipes.CLASSIFIER_FOLDS).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its posterior probability, holding out 20% from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(recipes.CLASSIFIER_FOLDS)
    return identify_language(docs, train_language_id(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and attention models, both trained with a 10% holdout."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = held_out(recipes.LANGUAGE_MODEL_FOLDS)
    counts = count_words(docs.filter(~is_held_out))
    model = train_language_model(docs.filter(~is_held_out), counts)
    return unigram_scores(score_texts(docs, model), counts).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "n_subwords", "perplexity"),
    )
