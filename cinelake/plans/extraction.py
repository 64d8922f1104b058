"""Extraction job: select listed movies and write their documents to the landing area.

A separate crawler calls the movie API. This job reads the crawler's two logs: listings and
responses. The landing area is a directory of files, plus an optional *archive*: a table of files
previously compacted out of that directory.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from cinelake.operators.dedup import keep_first, keep_last
from cinelake.operators.joins import broadcast_if_small, prefilter_by_keys
from cinelake.operators.ranking import add_row_numbers, top_rows
from cinelake.plans.responses import FETCH_ORDER, usable_responses
from cinelake.sources import landing, storage
from cinelake.sources.tables import TableFolder, repartition_small_scan

logger = logging.getLogger(__name__)

DEFAULT_TARGET = 2000
MIN_VOTES = 50
SORT_BY = "popularity.desc"
MANIFEST_NAME = "_movie_ids.json"
MANIFEST_TABLE = "manifest"

# Up to this many candidates are ranked in a single task and written to a JSON manifest. Larger targets use
# distributed ranking and a manifest table.
MAX_SMALL_TARGET = 100_000


@dataclass(frozen=True)
class ExtractionReport:
    """Result of an extraction run.

    ``outcomes`` has one row per candidate movie: ``movie_id, file_name, n_listed, rank_no, outcome, response_id``.
    """

    outcomes: DataFrame
    n_saved: int
    n_skipped: int
    n_failed: int


def eligible_listings(listings: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return listings that have a nonzero ``movie_id`` and at least ``min_votes`` votes and are not marked adult."""
    return listings.filter(col("vote_count") >= min_votes).filter(
        "adult IS NOT TRUE AND movie_id != 0"
    )


def top_listings(
    listings: DataFrame,
    target: int | None = DEFAULT_TARGET,
    min_votes: int = MIN_VOTES,
    sort_by: str = SORT_BY,
) -> DataFrame:
    """Return the top ``target`` distinct eligible listings (all if None), with a 1-based ``rank_no``.

    ``sort_by`` is a column name followed by ``.desc`` or ``.asc``. Nulls sort last, and ties are
    broken by ascending ``listing_id``.

    Duplicates are normally rare, so a small target can be met from the top ``2 * target`` rows
    without a shuffle. The full log is deduplicated only if those rows have too few distinct listings.
    """
    column, _, direction = sort_by.rpartition(".")
    if column not in listings.columns or direction not in ("asc", "desc"):
        raise ValueError(
            f"sort_by must be a column of the listings followed by .asc or .desc, unlike {sort_by!r}"
        )
    order = [
        desc_nulls_last(column) if direction == "desc" else asc_nulls_last(column),
        "listing_id",
    ]
    eligible = eligible_listings(listings, min_votes).select(
        *dict.fromkeys(["listing_id", "movie_id", column])
    )
    if target is None or target > MAX_SMALL_TARGET:
        ranked = add_row_numbers(eligible.distinct(), order, "rank_no").select(
            "rank_no", *eligible.columns
        )
        return ranked if target is None else ranked.filter(col("rank_no") <= target)
    head = storage.checkpoint(eligible.orderBy(*order).limit(2 * target))
    n_rows, n_listings = head.agg(count(lit(1)), count_distinct("listing_id")).first()
    can_use_head = n_listings >= target or n_rows < 2 * target
    return top_rows(
        (head if can_use_head else eligible).distinct(), order, target
    ).select("rank_no", *head.columns)


def get_landed_movie_ids(files: DataFrame) -> DataFrame:
    """Extract ``movie_id`` from each canonical movie file name, without checking file contents."""
    return files.select(
        landing.landed_movie_id(col("file_name")).alias("movie_id")
    ).dropna()


def get_fetch_backlog(
    listings: DataFrame, responses: DataFrame, files: DataFrame
) -> DataFrame:
    """Return eligible movies that have no landed file, with their attempt count and latest HTTP status."""
    eligible = (
        eligible_listings(listings)
        .groupBy("movie_id")
        .agg(F.max("popularity").alias("max_popularity"))
    )
    attempts = (
        responses.select("movie_id", "http_status", *FETCH_ORDER)
        .distinct()
        .groupBy("movie_id")
        .agg(
            count(lit(1)).alias("n_attempts"),
            max_by("http_status", struct(*FETCH_ORDER)).alias("last_status"),
        )
    )
    pending = eligible.join(get_landed_movie_ids(files), "movie_id", "left_anti")
    return pending.join(attempts, "movie_id", "left").fillna(0, ["n_attempts"])


def select_response_per_movie(
    responses: DataFrame, newest: bool, require_id: bool = False
) -> DataFrame:
    """Return the earliest or latest usable response for each movie, including its body."""
    usable = usable_responses(responses, ["id"])
    if require_id:
        usable = usable.filter(isnotnull("doc.id"))
    deduplicate = keep_last if newest else keep_first
    return deduplicate(
        usable.select("movie_id", *FETCH_ORDER, "body_text"), ["movie_id"], FETCH_ORDER
    )


def run_extraction(
    listings: DataFrame,
    responses: DataFrame,
    landing_dir: str,
    target: int | None = DEFAULT_TARGET,
    force: bool = False,
    archive: DataFrame | None = None,
    min_votes: int = MIN_VOTES,
    sort_by: str = SORT_BY,
) -> ExtractionReport:
    """Write one ``movie_<id>.json`` per candidate movie that has a usable response.

    Each file is written atomically, so a rerun after an interruption writes only the missing files.
    Documents without an ``id`` key are never written, since the cleaning job would reject them.

    Args:
        listings: The crawler's log of ranking entries.
        responses: The crawler's log of detail requests.
        landing_dir: Directory to write the files to.
        target: Number of listings to select, or None for all. Their ids are written to the manifest in rank order.
        force: If True, write each movie's latest response, overwriting any existing file. Otherwise,
            skip landed movies and write the earliest response for the rest.
        archive: Compacted files that count as landed although they are no longer in the directory.
        min_votes: Minimum vote count for a listing to be eligible.
        sort_by: Sort order of the listings; see :func:`top_listings`.
    """
    spark = listings.sparkSession
    selected = top_listings(listings, target, min_votes, sort_by)
    if target is None or target > MAX_SMALL_TARGET:
        TableFolder(spark, landing_dir).write(MANIFEST_TABLE, selected)
    else:
        manifest = [row.movie_id for row in selected.orderBy("rank_no").collect()]
        storage.write_json(spark, f"{landing_dir}/{MANIFEST_NAME}", manifest)
    candidates = (
        selected.groupBy("movie_id")
        .agg(
            count(lit(1)).alias("n_listed"),
            F.min("rank_no").cast("bigint").alias("rank_no"),
        )
        .withColumn("file_name", landing.movie_file_name(col("movie_id")))
    )
    flagged = storage.checkpoint(
        candidates.withColumn("is_landed", lit(False))
        if force
        else _flag_landed(candidates, landing_dir, archive)
    )
    pending_responses = prefilter_by_keys(
        repartition_small_scan(responses), flagged.filter("NOT is_landed"), "movie_id"
    )
    # Force a sort-merge join: Spark underestimates the size of parsed rows and would broadcast all the bodies.
    fetched = select_response_per_movie(
        pending_responses, newest=force, require_id=True
    ).hint("merge")
    is_saved = ~col("is_landed") & isnotnull("response_id")
    # Checkpoint the outcomes before writing any files, since the writes change the landing directory's contents.
    outcomes = storage.checkpoint(
        flagged.join(fetched, "movie_id", "left").select(
            "movie_id",
            "file_name",
            "n_listed",
            "rank_no",
            when(col("is_landed"), "skipped")
            .when(is_saved, "saved")
            .otherwise("failed")
            .alias("outcome"),
            when(is_saved, col("response_id")).alias("response_id"),
            when(is_saved, col("body_text")).alias("file_text"),
        )
    )
    landing.write_files(outcomes.filter("outcome = 'saved'"), landing_dir)
    counts = {"saved": 0, "skipped": 0, "failed": 0} | dict(
        outcomes.groupBy("outcome").count().collect()
    )
    logger.info("Extracted into %s: %s", landing_dir, counts)
    return ExtractionReport(
        outcomes.drop("file_text"), counts["saved"], counts["skipped"], counts["failed"]
    )


def _flag_landed(
    candidates: DataFrame, landing_dir: str, archive: DataFrame | None
) -> DataFrame:
    flagged = landing.flag_existing(candidates, landing_dir, "is_landed")
    if archive is None:
        return flagged
    joined = flagged.join(
        get_landed_movie_ids(archive).withColumn("is_archived", lit(True)),
        "movie_id",
        "left",
    )
    return joined.withColumn("is_landed", coalesce("is_archived", "is_landed")).drop(
        "is_archived"
    )


def refresh_archive(
    listings: DataFrame, responses: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the archive with each eligible movie's latest usable response upserted, writing no landing files.

    Adds ``action`` ('replaced', 'added' or 'kept') and the upserted ``response_id``. A movie without
    a usable response keeps its file. Unchanged file contents are not shuffled as long as the
    incoming file names are small enough to broadcast.
    """
    eligible_ids = storage.checkpoint(
        eligible_listings(listings).select("movie_id").distinct()
    )
    latest = select_response_per_movie(
        repartition_small_scan(prefilter_by_keys(responses, eligible_ids, "movie_id")),
        newest=True,
    )
    incoming = latest.join(eligible_ids, "movie_id", "left_semi").select(
        landing.movie_file_name(col("movie_id")).alias("file_name"),
        col("fetched_at").alias("modified_at"),
        col("body_text").alias("file_text"),
        "response_id",
    )
    incoming = storage.stage(incoming, "fresh-files")
    file_names = broadcast_if_small(incoming.select("file_name"))
    replaced = archive.select("file_name", lit("replaced").alias("action")).join(
        file_names, "file_name", "left_semi"
    )
    upserted = incoming.join(
        broadcast_if_small(storage.checkpoint(replaced)), "file_name", "left"
    )
    unchanged = archive.join(file_names, "file_name", "left_anti").withColumn(
        "action", lit("kept")
    )
    return unchanged.unionByName(
        upserted.fillna("added", ["action"]), allowMissingColumns=True
    )
