"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory used to train its model. All stages except the
last preserve their input columns. See each stage's operator for how it handles nulls, empty or very long texts,
duplicate rows and empty tables.

:func:`run` returns the packing plan. :func:`run_in_workspace`, which also backs this module's CLI, persists every
stage's output and the assembled sequences, and resumes interrupted runs.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm import recipes
from cinelake.llm.corpus import read_table
from cinelake.llm.minhash import MinHashSettings, drop_near_duplicates
from cinelake.llm.mixing import fit_mixture, resample
from cinelake.llm.packing import PackingConstraints, assemble_sequences, pack_documents
from cinelake.llm.pii import redact_personal_data
from cinelake.llm.subwords import Subwords
from cinelake.llm.toxicity import drop_toxic
from cinelake.plans.stages import StageMetrics, run_stages
from cinelake.session import build_session
from cinelake.sources.storage import stage
from cinelake.sources.tables import TableFolder, repartition_small_scan


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.5. Keep null and empty texts, and keep all rows if none is labelled toxic."""
    return drop_toxic(
        repartition_small_scan(docs), recipes.build_toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingle similarity >= 0.8). Texts without words never match."""
    return drop_near_duplicates(docs, MinHashSettings(shingle_words=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the modified texts. No rows are dropped."""
    return redact_personal_data(
        repartition_small_scan(docs),
        recipes.personal_data_tagger(spark, sf_dir),
        length_column="n_chars",
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that domains and sources reach their target shares of the input token count."""
    return resample(
        docs,
        fit_mixture(
            docs, recipes.build_domain_classifier(spark, sf_dir), recipes.MIX_TARGETS
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into sequences. Upsampled copies of a document never share a sequence."""
    return pack_documents(docs, Subwords.load(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def run_in_workspace(
    spark: SparkSession, sf_dir: str, workspace: str, restart_from: str | None = None
) -> dict[str, StageMetrics]:
    """Write each stage's output to ``workspace`` under its name, then write ``sequences``, and return the row counts.

    ``sequences`` holds the token ids for training, one row per bin. An interrupted run resumes after its last
    completed stage, and a completed run starts over. Pass ``restart_from`` to rerun from a specific stage instead.
    """
    tables = TableFolder(spark, workspace)

    def write_output(name: str, df: DataFrame) -> StageMetrics:
        return {"rows": tables.write(name, df).count()}

    def run_stage(
        name: str, transform: Callable[..., DataFrame], previous: str | None
    ) -> StageMetrics:
        docs = (
            tables.read(previous)
            if previous
            else read_table(spark, sf_dir, "documents")
        )
        return write_output(name, transform(spark, docs, sf_dir))

    def write_sequences() -> StageMetrics:
        packing_plan = tables.read("packing")
        docs = tables.read("mixing")
        return write_output(
            "sequences",
            assemble_sequences(
                packing_plan, docs, Subwords.load(spark), PackingConstraints().capacity
            ),
        )

    predecessors = [None, *(name for name, _ in STAGES)]
    steps = {
        name: partial(run_stage, name, transform, previous)
        for (name, transform), previous in zip(STAGES, predecessors)
    }
    return run_stages(
        spark, workspace, {**steps, "sequences": write_sequences}, restart_from
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "--corpus", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--workspace",
        required=True,
        help="folder that holds every stage's table and the progress",
    )
    parser.add_argument("--restart-from", help="stage to go back to")
    args = parser.parse_args(argv)
    print(
        json.dumps(
            run_in_workspace(
                build_session(), args.corpus, args.workspace, args.restart_from
            )
        )
    )


if __name__ == "__main__":
    main()
