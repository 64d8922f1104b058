"""Genre labels, class counts and balanced class weights for the classification targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from cinelake.plans.nesting import filter_known_movies

# Each class adds an element to every label vector and needs its own model, so the number of classes is limited.
MAX_CLASSES = 10_000


def label_list(names: Column) -> Column:
    """Return the distinct non-null names in code point order, or an empty array if ``names`` is null."""
    return coalesce(array_sort(array_distinct(array_compact(names))), array())


def with_genre_labels(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Add a ``genres`` column with each movie's genre names, normalised as in :func:`label_list`.

    Names are deduplicated map-side, so each task shuffles a class at most once per movie, however many rows it has.
    """
    movie_genres = genres.groupBy(col("movie_id").alias("id")).agg(
        collect_set("genre_name").alias("genres")
    )
    return movies.join(movie_genres, "id", "left").withColumn(
        "genres", coalesce(sort_array("genres"), array())
    )


def get_genre_classes(labelled: DataFrame, max_classes: int = MAX_CLASSES) -> list[str]:
    """Return the distinct ``genres`` labels in code point order. Raise ValueError for more than ``max_classes``."""
    rows = (
        labelled.select(explode("genres").alias("genre"))
        .distinct()
        .orderBy("genre")
        .take(max_classes + 1)
    )
    if len(rows) > max_classes:
        raise ValueError(
            f"more than {max_classes} distinct genre names; clean them, or raise max_classes"
        )
    return [row.genre for row in rows]


def label_vector(classes: Sequence[str]) -> Column:
    """Encode the ``genres`` column as a multi-hot vector with one element per class."""
    class_array = lit(list(classes)).cast("array<string>")
    return transform(
        class_array, lambda name: array_contains("genres", name).cast("int")
    )


def multi_hot_encode(labelled: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return ``id``, the multi-hot vector ``labels`` and its sum ``n_labels``.

    The ordered class names are stored in the column metadata, which is preserved in Parquet.
    """
    class_array = lit(list(classes)).cast("array<string>")
    return labelled.select(
        "id",
        label_vector(classes).alias("labels", metadata={"classes": list(classes)}),
        size(array_intersect("genres", class_array)).alias("n_labels"),
    )


def compute_class_weights(engagement: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute the count, share and balanced class weight of each observed label, for engagement and every genre.

    ``engagement`` must contain every movie's ``id`` and ``high_engagement``. Negatives are counted by
    subtraction, which avoids a cross join of movies and genres.
    """
    n_movies, n_high = engagement.agg(
        count(lit(1)), count_if(col("high_engagement") == 1)
    ).first()
    genre_counts = (
        filter_known_movies(
            genres.select("movie_id", "genre_name").dropna().distinct(), engagement
        )
        .groupBy(concat(lit("genre:"), "genre_name").alias("target"))
        .agg(count(lit(1)).alias("n_positive"))
    )
    engagement_counts = engagement.sparkSession.range(1, numPartitions=1).select(
        lit("engagement"), lit(n_high)
    )
    class_counts = array(n_movies - col("n_positive"), col("n_positive"))
    n_classes = when(col("n_movies") == n_movies, 1).otherwise(2)
    return (
        genre_counts.union(engagement_counts)
        .select("target", posexplode(class_counts).alias("label", "n_movies"))
        .filter("n_movies > 0")
        .withColumns(
            {
                "share": col("n_movies") / n_movies,
                "weight": n_movies / (n_classes * col("n_movies")),
            }
        )
    )
