"""Serving-layer queries over the catalog. All amounts and ratings are capped gold values.

Functions that take ``entries`` expect one row per array element of a catalog movie, produced
either by exploding documents or by joining a bridge table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    min_by,
    when,
)

from cinelake.operators.quantiles import percentiles_by_group
from cinelake.operators.ranking import top_rows, top_rows_per_group
from cinelake.plans.gold import with_language_name

HIGH_ROI = 5


def _n_movies() -> Column:
    return count(lit(1)).alias("n_movies")


def _avg_revenue() -> Column:
    """Return the mean revenue, ignoring nulls."""
    return avg("revenue").alias("avg_revenue")


def join_entries(bridge_table: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join a bridge table to movies on the movie id."""
    return bridge_table.withColumnRenamed("movie_id", "id").join(movies, "id")


def join_memberships(bridge_table: DataFrame, key: str, movies: DataFrame) -> DataFrame:
    """Inner join the distinct, non-null (``movie_id``, ``key``) pairs of a bridge table to movies."""
    return join_entries(
        bridge_table.select("movie_id", key).dropna().distinct(), movies
    )


def top_by_revenue(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by revenue, breaking ties at the cap by uncapped revenue."""
    order_by = [desc_nulls_last("revenue"), desc_nulls_last("uncapped_revenue"), "id"]
    return top_rows(movies, order_by, k).select(
        "rank_no", "id", "title", "revenue", "budget"
    )


def top_by_roi(
    movies: DataFrame, roi_threshold: float = HIGH_ROI, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies by ROI among those strictly above ``roi_threshold``."""
    top_movies = top_rows(
        movies.filter(col("roi") > roi_threshold), [desc("roi"), "id"], k
    )
    return top_movies.select(
        "rank_no", "id", "title", "budget", "revenue", "profit", "roi"
    )


def revenue_by_genre(entries: DataFrame) -> DataFrame:
    """Return the entry count and mean revenue per genre name. Null names form one group."""
    return entries.groupBy(col("genre_name").alias("genre")).agg(
        _n_movies(), _avg_revenue()
    )


def revenue_by_genre_with_unclassified(
    movies: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return :func:`revenue_by_genre` plus an ``is_unclassified`` row for movies with no genre entries."""
    classified = revenue_by_genre(join_entries(genres, movies)).withColumn(
        "is_unclassified", lit(False)
    )
    unmatched_movies = movies.join(
        genres.select(col("movie_id").alias("id")).distinct(), "id", "left_anti"
    )
    unclassified = unmatched_movies.groupBy(lit(True).alias("is_unclassified")).agg(
        _n_movies(), _avg_revenue()
    )
    return classified.unionByName(unclassified, allowMissingColumns=True)


def revenue_by_decade(movies: DataFrame) -> DataFrame:
    return (
        movies.filter(isnotnull("decade"))
        .groupBy("decade")
        .agg(_n_movies(), _avg_revenue())
    )


def top_companies_by_entry_count(entries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` company names by entry count. Companies that share a name are grouped together."""
    counts = entries.groupBy(col("company_name").alias("company")).agg(_n_movies())
    top_companies = top_rows(counts, [desc("n_movies"), asc_nulls_last("company")], k)
    return top_companies.select("rank_no", "company", "n_movies")


def company_portfolios(movies: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the movie count per company id, with totals and exact median ROI over its financed movies.

    A movie is financed if both its budget and its revenue are above 0.
    """
    is_financed = expr("budget > 0 AND revenue > 0")
    financials = movies.select(
        "id",
        *[when(is_financed, col(c)).alias(c) for c in ("budget", "revenue", "roi")],
    )
    return percentiles_by_group(
        join_memberships(companies, "company_id", financials),
        "company_id",
        "roi",
        {"median_roi": 0.5},
        n_movies=_n_movies(),
        n_financed=count("budget"),
        total_budget=F.sum("budget"),
        total_revenue=F.sum("revenue"),
    )


def keywords_by_decade(movies: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the movie count, share of the decade's movies and mean revenue per keyword id and decade."""
    dated_movies = movies.filter(isnotnull("decade"))
    decade_counts = dated_movies.groupBy("decade").agg(
        count(lit(1)).alias("n_in_decade")
    )
    return (
        join_memberships(keywords, "keyword_id", dated_movies)
        .groupBy("keyword_id", "decade")
        .agg(_n_movies(), _avg_revenue())
        # Safe to broadcast: there is only one row per decade, regardless of catalog size.
        .join(broadcast(decade_counts), "decade")
        .selectExpr(
            "keyword_id",
            "decade",
            "n_movies",
            "n_movies / n_in_decade AS decade_share",
            "avg_revenue",
        )
    )


def summarize_collections(movies: DataFrame) -> DataFrame:
    """Return the movie count, release year range and total profit per collection.

    The collection name is taken from the lowest movie id for which it is not null.
    """
    id_if_named = when(isnotnull("collection_name"), col("id"))
    return (
        movies.filter(isnotnull("collection_id"))
        .groupBy("collection_id")
        .agg(
            min_by("collection_name", id_if_named).alias("collection_name"),
            _n_movies(),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
            F.sum("profit").alias("total_profit"),
        )
    )


def languages(movies: DataFrame, language_names: DataFrame) -> DataFrame:
    """Return the movie count and catalog share per original language, flagging codes found in the lookup table."""
    counts = with_language_name(
        movies.groupBy("original_language").agg(_n_movies()), language_names
    )
    share = col("n_movies") / movies.agg(_n_movies()).scalar()
    return counts.select(
        "original_language",
        "original_language_name",
        "is_mapped",
        "n_movies",
        share.alias("share"),
    )


def best_rated_by_genre(movies: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies per genre by vote-weighted rating."""
    rated_movies = join_memberships(
        genres, "genre_name", movies.filter(isnotnull("weighted_rating"))
    )
    top_movies = top_rows_per_group(
        rated_movies, "genre_name", [desc("weighted_rating"), "id"], k
    )
    return top_movies.select(
        col("genre_name").alias("genre"), "rank_no", "id", "title", "weighted_rating"
    )
