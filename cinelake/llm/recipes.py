"""Production settings, and helpers that use them to train models from a corpus directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from cinelake.llm.corpus import held_out, read_documents, read_table
from cinelake.llm.domains import DomainClassifier, train_domain_classifier
from cinelake.llm.mixing import MixTargets
from cinelake.llm.pii import pattern_examples
from cinelake.llm.pii_tagger import PiiTagger, train_tagger
from cinelake.llm.toxicity import ToxicityModel, train_toxicity_on_labels

# Number of folds to split the documents into. One fold is held out from training.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

LOW_QUALITY = "low_quality"

# Downsample low-quality text to 5% of the mix. Language and source shares move halfway to uniform in log space.
MIX_TARGETS = MixTargets(domain_weights={LOW_QUALITY: 0.05}, temperature=2.0)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    is_train = ~held_out(CLASSIFIER_FOLDS)
    docs, labels = (
        read_table(spark, data_dir, name).filter(is_train)
        for name in ("documents", "labels")
    )
    return train_toxicity_on_labels(docs, labels)


def personal_data_tagger(spark: SparkSession, data_dir: str) -> PiiTagger | None:
    """Train the PII tagger on regex matches, since a corpus directory has no hand-labelled spans."""
    return train_tagger(pattern_examples(read_documents(spark, data_dir)))


def build_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier with one domain per language for high-quality text, and one for all low-quality text."""
    docs = read_table(spark, data_dir, "documents")
    quality_labels = (
        read_table(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    domain_labels = quality_labels.join(
        docs.select("doc_id", "lang"), "doc_id"
    ).withColumn("domain", domain)
    return train_domain_classifier(docs, domain_labels)
