"""Queries for model features and targets, plus full-text search over the same TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from cinelake.catalog import GENRES, KEYWORDS
from cinelake.functions.numeric import double
from cinelake.models import features, targets
from cinelake.models.dataset import TrainingSettings
from cinelake.operators import tfidf
from cinelake.operators.sampling import draw_holdout
from cinelake.plans.gold import select_gold
from cinelake.plans.statistics import measure_catalog
from cinelake.queries.sql_parts import GENRE_MEMBERS, GOLD, build_query
from cinelake.sources import storage
from cinelake.sources.tables import load, load_bridge_tables, create_temp_table_folder

_TERMS = r"regexp_extract_all(lower({}), '[\pL\pN_][\pL\pN_]+')"

_TEXT_WEIGHTS = f"""
texts AS (
    SELECT id, concat_ws(' ', overview, tagline,
                         (SELECT string_agg(genre_name, ' ') FROM movie_genres WHERE movie_id = id),
                         (SELECT string_agg(keyword_name, ' ') FROM movie_keywords WHERE movie_id = id)) AS text
    FROM movies
), counts AS MATERIALIZED (
    SELECT id, term, count(*) AS tf FROM (SELECT id, unnest({_TERMS.format("text")}) AS term FROM texts) GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS n_occurrences,
           ln((1 + (SELECT count(*) FROM movies)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term
), weighted AS (
    SELECT id, term, tf, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM counts JOIN vocabulary USING (term)
)"""

_SCALED = "scaled AS (SELECT id, {} FROM gold)".format(
    ", ".join(
        f"""coalesce((coalesce({name}, 0) - avg(coalesce({name}, 0)) OVER ())
                     / nullif(stddev_pop(coalesce({name}, 0)) OVER (), 0), 0) AS {name}_z"""
        for name in features.NUMERIC_FEATURES
    )
)


def load_text_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the movies table and the genre and keyword bridge tables used to build the search text."""
    return load(spark, data_dir, "movies"), load_bridge_tables(
        spark, data_dir, [GENRES, KEYWORDS]
    )


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write the search text vocabulary, with each term's document frequency, total count and IDF."""
    movies, bridges = load_text_tables(spark, data_dir)
    term_counts = features.movie_term_counts(movies, bridges)
    return features.write_vocabulary(
        term_counts, movies.count(), create_temp_table_folder(spark, "tfidf")
    )


TFIDF_VOCABULARY_SQL = build_query(_TEXT_WEIGHTS, "SELECT * FROM vocabulary")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the sparse TF-IDF matrix of the search text, one row per movie and term."""
    output = create_temp_table_folder(spark, "tfidf")
    return output.write(
        "weights", features.text_weights(*load_text_tables(spark, data_dir), output)
    )


TFIDF_WEIGHTS_SQL = build_query(_TEXT_WEIGHTS, "SELECT * FROM weighted")


def full_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each genre name as a search query and return its top ten movies by TF-IDF score."""
    movies, bridges = load_text_tables(spark, data_dir)
    queries = bridges[GENRES.table].select(col("genre_name").alias("query_text"))
    return tfidf.search(
        features.text_weights(
            movies, bridges, create_temp_table_folder(spark, "tfidf")
        ),
        queries,
        k=10,
    )


FULL_TEXT_SEARCH_SQL = build_query(
    _TEXT_WEIGHTS,
    f"""searches AS (
        SELECT DISTINCT query_text, unnest({_TERMS.format("query_text")}) AS term
        FROM (SELECT DISTINCT genre_name AS query_text FROM movie_genres))""",
    """SELECT query_text,
              row_number() OVER (PARTITION BY query_text ORDER BY round(sum(weight), 9) DESC, id)::INT AS rank_no,
              id, sum(weight) AS score
       FROM searches JOIN weighted USING (term) GROUP BY query_text, id QUALIFY rank_no <= 10""",
)


def scaled_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each movie's runtime, popularity and release year to z-scores."""
    movies = load(spark, data_dir, "movies").withColumn(
        "release_year", year("release_date")
    )
    return movies.selectExpr(
        "id",
        *features.fit_scaling(
            movies, measure_catalog(movies, features.NUMERIC_FEATURES)
        ),
    )


SCALED_NUMERIC_FEATURES_SQL = build_query(GOLD, _SCALED, "SELECT * FROM scaled")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a sparse feature vector per movie from all its TF-IDF weights and scaled numeric features."""
    output = create_temp_table_folder(spark, "features")
    scaled_features = scaled_numeric_features(spark, data_dir)
    return output.write(
        "vectors",
        features.sparse_vectors(
            *load_text_tables(spark, data_dir), scaled_features, output
        ),
    )


FEATURE_VECTORS_SQL = build_query(
    GOLD,
    _SCALED,
    _TEXT_WEIGHTS,
    "places AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS place FROM vocabulary)",
    """lists AS (
        SELECT id, list(place ORDER BY place) AS places, list(weight ORDER BY place) AS text_weights
        FROM weighted JOIN places USING (term) GROUP BY id)""",
    """SELECT id, v + 3 AS n_features, list_concat(places, [v, v + 1, v + 2]) AS positions,
              list_concat(text_weights, [runtime_z, popularity_z, release_year_z]) AS weights
       FROM scaled LEFT JOIN lists USING (id), (SELECT count(*) AS v FROM vocabulary)""",
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible train/test split shared by all classifiers, holding out exactly 20% of the movies."""
    movies = load(spark, data_dir, "movies")
    settings = TrainingSettings()
    holdout = draw_holdout(movies, "id", settings.test_share, settings.seed)
    return movies.select(
        "id",
        holdout.split.alias("split"),
        lit(holdout.n_test).cast("bigint").alias("n_test"),
    )


def engagement_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each movie by whether its capped vote count exceeds the catalog's 70th percentile."""
    movies = load(spark, data_dir, "movies")
    statistics = measure_catalog(movies, [], high_marks=["vote_count"])
    return select_gold(movies, statistics, "id", "vote_count").withColumns(
        {
            "threshold": double(statistics.high_marks["vote_count"]),
            "high_engagement": statistics.is_high("vote_count"),
        }
    )


ENGAGEMENT_TARGET_SQL = build_query(
    GOLD, "SELECT id, vote_count, threshold, high_engagement FROM gold"
)


def genre_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each movie's genres. The ``labels`` column's metadata lists the classes in order."""
    movie_ids = load(spark, data_dir, "movies").select("id")
    genres = load(spark, data_dir, GENRES.table)
    labelled_movies = storage.checkpoint(targets.with_genre_labels(movie_ids, genres))
    return targets.multi_hot_encode(
        labelled_movies, targets.get_genre_classes(labelled_movies)
    )


GENRE_MULTI_HOT_SQL = build_query(
    GENRE_MEMBERS,
    "classes AS (SELECT coalesce(list(DISTINCT genre ORDER BY genre), []) AS names FROM members)",
    "held AS (SELECT id, list(genre) AS genres FROM members GROUP BY id)",
    """SELECT id, [coalesce(list_contains(genres, name), false)::INT FOR name IN names] AS labels,
              coalesce(len(genres), 0)::INT AS n_labels
       FROM movies LEFT JOIN held USING (id), classes""",
)


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for the engagement and genre targets."""
    return targets.compute_class_weights(
        engagement_target(spark, data_dir), load(spark, data_dir, GENRES.table)
    )


CLASS_BALANCE_WEIGHTS_SQL = build_query(
    GOLD,
    GENRE_MEMBERS,
    """labelled AS (
        SELECT 'engagement' AS target, high_engagement AS label FROM gold
        UNION ALL
        SELECT 'genre:' || c.genre, (EXISTS (SELECT 1 FROM members m WHERE m.id = gold.id AND m.genre = c.genre))::INT
        FROM gold, (SELECT DISTINCT genre FROM members) c)""",
    """SELECT target, label, count(*) AS n_movies, count(*) / (SELECT count(*) FROM movies) AS share,
              (SELECT count(*) FROM movies) / (count(*) OVER (PARTITION BY target) * count(*)) AS weight
       FROM labelled GROUP BY target, label""",
)
