"""The command line: ``python -m cinelake <job> ...``, with one subcommand per job.

Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cinelake.models import engagement, genre, revenue_tier, scoring
from cinelake.models.dataset import TrainingSettings, silver_examples
from cinelake.plans import (
    documents,
    exploration,
    extraction,
    gold,
    merge,
    silver,
    workflow,
)
from cinelake.session import build_session
from cinelake.sources import landing
from cinelake.sources.tables import INPUT_SCHEMAS, TableFolder, load, load_bridge_tables
from cinelake.streaming.extraction import OutcomeMonitor, ResponseLander
from cinelake.streaming.gold import GenreCounter, GoldUpdater
from cinelake.streaming.journal import LandingJournal
from cinelake.streaming.runner import read_parquet_stream
from cinelake.streaming.silver import SilverUpdater

Arguments = argparse.Namespace

_SIMPLE_STREAMING_JOBS = {
    "land": ResponseLander,
    "outcomes": OutcomeMonitor,
    "silver": SilverUpdater,
    "genres": GenreCounter,
}

_FOLDER_ARG_HELP = {
    "inputs": "folder of input tables: discover_listings, detail_responses, raw_movie_files, language_names",
    "landing": "folder of movie_*.json files",
    "silver": "folder of silver tables",
    "gold": "folder of gold tables",
    "model": "folder of saved engagement models",
    "models": "folder of all saved models, as the refresh command writes it",
    "arrivals": "for the silver job a landing folder, else a folder in which Parquet files of responses arrive",
    "tables": "folder of the tables that the query reads",
    "output": "folder to write to",
    "workspace": "folder that holds every stage's output and the progress so far",
}


def _load_crawl_logs(spark: SparkSession, inputs: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, inputs, "discover_listings"), load(
        spark, inputs, "detail_responses"
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Land the documents of the most popular listings."""
    archive = (
        load(spark, args.inputs, "raw_movie_files") if args.skip_archived else None
    )
    logs = _load_crawl_logs(spark, args.inputs)
    target = args.target or None
    extraction.run_extraction(
        *logs, args.landing, target, args.force, archive, args.min_votes, args.sort_by
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Pack a landing folder into the table raw_movie_files."""
    silver.compact_landing(spark, args.landing, args.output, args.archive)


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Clean a landing folder into silver tables."""
    silver.run_silver(spark, args.landing, args.output)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a landing folder into a copy of existing silver tables."""
    merge.run_merge(
        landing.read_movie_files(spark, args.landing), args.silver, args.output
    )


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Enrich silver tables into gold tables."""
    language_names = load(spark, args.inputs, "language_names")
    report = gold.run_gold(
        spark,
        args.silver,
        args.output,
        language_names,
        args.estimate_volumes,
        args.cap_factor,
    )
    report.capping.show()


def _load(spark: SparkSession, args: Arguments) -> None:
    """Turn gold tables into nested documents and answer the serving questions."""
    report = documents.run_load(
        spark, args.gold, args.output, args.format, drop=not args.append
    )
    for question, answer in report.answers.items():
        print(question)
        answer.show(truncate=False)


def _explore(spark: SparkSession, args: Arguments) -> None:
    """Write the tables behind all charts of the gold catalog."""
    exploration.run_exploration(spark, args.gold, args.output)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save the classifiers for one target."""
    folders = (args.gold, args.output)
    settings = TrainingSettings(text_width=args.text_width, seed=args.seed)
    if args.target == "engagement":
        scores = engagement.run_engagement(
            spark, *folders, settings, args.percentile
        ).comparison
    elif args.target == "genres":
        scores = genre.run_genres(spark, *folders, settings).scores
    else:
        scores = revenue_tier.run_revenue_tiers(spark, *folders, settings).scores
    scores.show(truncate=False)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score the engagement of landed movies that the silver catalog lacks."""
    files = landing.read_movie_files(spark, args.landing)
    known_movies = load(spark, args.silver, "movies")
    scores = scoring.score_new_files(files, known_movies, args.model)
    TableFolder(spark, args.output).write("new_movie_scores", scores).show()


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Predict engagement, genres and revenue tier of all landed movies."""
    predictions = scoring.score_all(
        landing.read_movie_files(spark, args.landing), args.models
    )
    TableFolder(spark, args.output).write("predictions", predictions).show()


def _suggest(spark: SparkSession, args: Arguments) -> None:
    """Suggest genres for the silver movies that have none."""
    movies = load(spark, args.silver, "movies")
    bridges = load_bridge_tables(spark, args.silver)
    genre.suggest_genres(
        silver_examples(movies, bridges, genres_in_text=False), args.output
    )


def _build(spark: SparkSession, args: Arguments) -> None:
    """Extract, clean, enrich and label a new catalog, resuming a run that stopped."""
    target = args.target or None
    settings = workflow.BuildSettings(
        target, args.min_votes, args.sort_by, args.cap_factor, args.percentile
    )
    inputs = *_load_crawl_logs(spark, args.inputs), load(
        spark, args.inputs, "language_names"
    )
    workflow.build_catalog(*inputs, args.workspace, settings, args.restart_from)


def _update(spark: SparkSession, args: Arguments) -> None:
    """Carry a landing folder through existing silver tables to gold and documents, resuming a run that stopped."""
    files = landing.read_movie_files(spark, args.landing)
    language_names = load(spark, args.inputs, "language_names")
    workflow.update_catalog(
        files, args.silver, language_names, args.workspace, args.restart_from
    )


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Clean, enrich and load the table raw_movie_files, resuming a run that stopped."""
    files, language_names = (
        load(spark, args.inputs, name) for name in ("raw_movie_files", "language_names")
    )
    workflow.rebuild_catalog(files, language_names, args.workspace, args.restart_from)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Extract, rebuild and retrain everything, resuming a run that stopped."""
    archive, language_names = (
        load(spark, args.inputs, name) for name in ("raw_movie_files", "language_names")
    )
    logs = _load_crawl_logs(spark, args.inputs)
    workflow.refresh_and_retrain(
        *logs, archive, language_names, args.workspace, restart_from=args.restart_from
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over arriving files."""
    if args.job == "gold":
        job = GoldUpdater(spark, args.output, load(spark, args.catalog, "movies"))
    else:
        job = _SIMPLE_STREAMING_JOBS[args.job](spark, args.output)
    if args.job != "silver":
        arrivals = read_parquet_stream(
            spark,
            args.arrivals,
            INPUT_SCHEMAS["detail_responses"],
            args.files_per_batch,
        )
        job.start(arrivals, args.interval).awaitTermination()
        return
    journal = LandingJournal(spark, args.arrivals, f"{args.output}/journal")
    query = job.start(journal.follow(args.files_per_batch), args.interval)
    while not query.awaitTermination(args.poll_seconds):
        if args.interval:
            journal.record()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query, such as serving.top_companies, and show or store its result."""
    result = args.query(spark, args.tables)
    if args.output:
        TableFolder(spark, args.output).write(args.query.__name__, result)
    else:
        result.show(truncate=60)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        module, function = name.split(".")
        return getattr(importlib.import_module(f"cinelake.queries.{module}"), function)
    except (ValueError, ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"cinelake.queries has no query {name}"
        ) from None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cinelake", description="Spark jobs for a movie catalog."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[SparkSession, Arguments], None], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_ARG_HELP[folder]
            )
        return subparser

    extract = command(_extract, "inputs", "landing")
    extract.add_argument(
        "--force",
        action="store_true",
        help="land the newest response over existing files",
    )
    extract.add_argument(
        "--skip-archived",
        action="store_true",
        help="count the files in raw_movie_files as landed",
    )
    command(_compact, "landing", "output").add_argument(
        "--archive", help="an earlier output to carry over"
    )
    command(_clean, "landing", "output")
    command(_merge, "landing", "silver", "output")
    enrich = command(_enrich, "inputs", "silver", "output")
    enrich.add_argument(
        "--estimate-volumes",
        action="store_true",
        help="report estimated distinct counts",
    )
    loading = command(_load, "gold", "output")
    loading.add_argument("--format", choices=["parquet", "json"], default="parquet")
    loading.add_argument(
        "--append",
        action="store_true",
        help="add to the stored documents instead of dropping them",
    )
    command(_explore, "gold", "output")
    train = command(_train, "gold", "output")
    train.add_argument("target", choices=["engagement", "genres", "revenue-tiers"])
    train.add_argument(
        "--text-width",
        type=int,
        default=TrainingSettings.text_width,
        help="positions for all terms",
    )
    train.add_argument("--seed", type=int, default=TrainingSettings.seed)
    command(_score, "landing", "silver", "model", "output")
    command(_predict, "landing", "models", "output")
    command(_suggest, "silver", "output")
    build, rebuild, refresh = (
        command(action, "inputs", "workspace")
        for action in (_build, _rebuild, _refresh)
    )
    for staged in (
        build,
        rebuild,
        refresh,
        command(_update, "inputs", "landing", "silver", "workspace"),
    ):
        staged.add_argument("--restart-from", help="stage to go back to")
    for job, setting, kind, meaning in (
        (extract, "target", int, "listings to take; 0 takes all"),
        (extract, "min_votes", int, "the fewest votes that a listing needs"),
        (extract, "sort_by", str, "the order of the listings, such as vote_count.desc"),
        (
            enrich,
            "cap_factor",
            float,
            "interquartile ranges beyond the quartiles at which numbers are capped",
        ),
        (
            train,
            "percentile",
            float,
            "the percentile of the vote counts above which engagement is high",
        ),
    ):
        for subparser in (job, build):
            default = getattr(workflow.BuildSettings, setting)
            subparser.add_argument(
                f"--{setting.replace('_', '-')}",
                type=kind,
                default=default,
                help=meaning,
            )
    stream = command(_stream, "arrivals", "output")
    stream.add_argument("job", choices=[*_SIMPLE_STREAMING_JOBS, "gold"])
    stream.add_argument(
        "--catalog", help="silver folder whose statistics the gold job freezes"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )
    stream.add_argument(
        "--poll-seconds",
        type=int,
        default=60,
        help="how often the silver job looks for changed files",
    )
    query = command(_query, "tables")
    query.add_argument("query", type=_find_query)
    query.add_argument("--output", help=_FOLDER_ARG_HELP["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.action is _stream and args.job == "gold" and not args.catalog:
        parser.error("the gold stream needs --catalog")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("cinelake").setLevel(logging.INFO)
    args.action(build_session(), args)
