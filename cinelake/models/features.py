"""Feature tables: the movies' TF-IDF matrix over the full vocabulary, and scaled numeric features.

Vote and monetary columns define the targets, so they are excluded from the features to avoid target leakage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    sort_array,
    struct,
)

from cinelake.catalog import GENRES, KEYWORDS, BridgeSpec
from cinelake.functions.numeric import sql_number
from cinelake.operators import tfidf
from cinelake.operators.joins import union_all
from cinelake.operators.ranking import add_row_numbers
from cinelake.plans.nesting import filter_known_movies
from cinelake.plans.statistics import CatalogStatistics
from cinelake.sources.storage import stage
from cinelake.sources.tables import TableFolder

NUMERIC_FEATURES = ("runtime", "popularity", "release_year")
SCALED_FEATURES = tuple(f"{name}_z" for name in NUMERIC_FEATURES)


def fit_scaling(movies: DataFrame, statistics: CatalogStatistics) -> list[str]:
    """Return SQL expressions for the scaled features, with the catalog's caps, means and standard deviations inlined.

    Each feature is capped, imputed with 0 if null, and standardised by the population standard deviation; a constant
    feature becomes 0. The expressions are plain SQL, so they can be saved as a Spark ML pipeline stage.
    """

    def cap_and_impute(name: str) -> str:
        caps = statistics.quartiles[name].caps if name in statistics.quartiles else None
        capped = (
            f"least(greatest({name}, {sql_number(caps[0])}), {sql_number(caps[1])})"
            if caps
            else name
        )
        return f"IF({name} IS NULL, 0, double({capped}))"

    exprs = [cap_and_impute(name) for name in NUMERIC_FEATURES]
    moments = movies.selectExpr(
        *[f"(min({e}) < max({e}), avg({e}), stddev_pop({e}))" for e in exprs]
    ).first()
    return [
        (
            f"({expr} - {sql_number(mean)}) / {sql_number(stddev)} AS {name}"
            if has_variance
            else f"0D AS {name}"
        )
        for name, expr, (has_variance, mean, stddev) in zip(
            SCALED_FEATURES, exprs, moments
        )
    ]


def _overview_tagline_texts(movies: DataFrame) -> DataFrame:
    return movies.select("id", concat_ws(" ", "overview", "tagline").alias("text"))


def _names(bridges: Mapping[str, DataFrame], specs: Sequence[BridgeSpec]) -> DataFrame:
    return union_all(
        bridges[spec.table].select("movie_id", col(spec.name).alias("text"))
        for spec in specs
    )


def movie_texts(
    movies: DataFrame, bridges: Mapping[str, DataFrame], specs: Sequence[BridgeSpec]
) -> DataFrame:
    """Return each movie's search text fragments as ``id, text, count``, aggregating duplicate names into one row."""
    name_counts = filter_known_movies(
        _names(bridges, specs).groupBy("movie_id", "text").count(), movies
    )
    return (
        _overview_tagline_texts(movies)
        .withColumn("count", lit(1))
        .unionByName(name_counts)
    )


def movie_term_counts(
    movies: DataFrame,
    bridges: Mapping[str, DataFrame],
    specs: Sequence[BridgeSpec] = (GENRES, KEYWORDS),
) -> DataFrame:
    """Return ``id, term, tf`` for each movie's overview, tagline and names from the bridge tables in ``specs``.

    Word order does not matter, so the fragments are tokenised separately rather than concatenated.
    """
    return tfidf.count_terms(
        _overview_tagline_texts(movies).unionByName(
            filter_known_movies(_names(bridges, specs), movies)
        )
    )


def write_vocabulary(
    term_counts: DataFrame, n_movies: int, output: TableFolder
) -> DataFrame:
    """Fit the vocabulary and write it out so that it can be reused to compute TF-IDF weights for new movies."""
    return output.write("vocabulary", tfidf.fit_vocabulary(term_counts, n_movies))


def text_weights(
    movies: DataFrame, bridges: Mapping[str, DataFrame], output: TableFolder
) -> DataFrame:
    """Return the TF-IDF matrix as ``id, term, tf, weight`` and write its vocabulary to ``output``."""
    term_counts = stage(movie_term_counts(movies, bridges), "term-counts")
    vocabulary = write_vocabulary(term_counts, movies.count(), output)
    return tfidf.compute_tfidf_weights(term_counts, vocabulary).select(
        "id", "term", "tf", "weight"
    )


def sparse_vectors(
    movies: DataFrame,
    bridges: Mapping[str, DataFrame],
    scaled_features: DataFrame,
    output: TableFolder,
) -> DataFrame:
    """Build sparse vectors of TF-IDF weights followed by scaled features, as ``id, n_features, positions, weights``.

    Terms are indexed in code point order. The vocabulary, including positions, is written to ``output``.
    """
    term_counts = stage(movie_term_counts(movies, bridges), "term-counts")
    indexed_terms = add_row_numbers(
        tfidf.fit_vocabulary(term_counts, movies.count()), ["term"], "position", start=0
    )
    vocabulary = output.write("vocabulary", indexed_terms)
    n_terms = vocabulary.count()
    text_features = (
        tfidf.compute_tfidf_weights(term_counts, vocabulary)
        .groupBy("id")
        .agg(sort_array(collect_list(struct("position", "weight"))).alias("text"))
    )
    numeric_entries = array(
        *[
            struct(
                lit(n_terms + offset).cast("bigint").alias("position"),
                col(name).alias("weight"),
            )
            for offset, name in enumerate(SCALED_FEATURES)
        ]
    )
    entries = coalesce(concat("text", numeric_entries), numeric_entries)
    return scaled_features.join(text_features, "id", "left").select(
        "id",
        lit(n_terms + len(SCALED_FEATURES)).cast("bigint").alias("n_features"),
        entries["position"].alias("positions"),
        entries["weight"].alias("weights"),
    )
