"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, lit, md5, when

from cinelake.catalog import GENRES, KEYWORDS
from cinelake.plans import nesting, serving
from cinelake.queries import cleaning, enrichment, exploration, extraction
from cinelake.queries import serving as serving_queries
from cinelake.session import FORCE_SKEW_SPLITTING
from cinelake.sources.tables import repartition_small_scan
from tests.support import get_physical_plan

TINY_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    FORCE_SKEW_SPLITTING: "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_scanned_columns(plan):
    return [
        sorted(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_scans_prune_unused_columns(spark, tiny_catalog_dir):
    plan = get_physical_plan(
        serving_queries.decade_revenue_summary(spark, tiny_catalog_dir)
    )
    assert get_scanned_columns(plan) == [["release_date", "revenue"]]
    assert "_text" not in get_physical_plan(
        extraction.pending_movie_ids(spark, tiny_catalog_dir)
    )


def test_json_is_parsed_once_and_file_name_filter_is_pushed_down(
    spark, tiny_catalog_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(cleaning.silver_id_bridges(spark, tiny_catalog_dir))
    assert plan.count("parseJson") == 1
    assert "StringStartsWith(file_name,movie_)" in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, tiny_catalog_dir):
    for query in (serving_queries.top_revenue_movies, exploration.complete_rows_sample):
        plan = get_physical_plan(query(spark, tiny_catalog_dir))
        assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    per_genre_plan = get_physical_plan(
        serving_queries.top_rated_per_genre(spark, tiny_catalog_dir)
    )
    assert re.search("WindowGroupLimit.*Partial", per_genre_plan)


def test_queries_do_not_force_broadcast_of_catalog_tables(
    spark, tiny_catalog_dir, like_a_cluster
):
    for query in (
        serving_queries.genre_revenue_summary,
        serving_queries.top_companies,
        extraction.pending_movie_ids,
    ):
        assert "Broadcast" not in get_physical_plan(query(spark, tiny_catalog_dir))


def test_profile_groups_long_strings_by_hash(spark, tiny_catalog_dir, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_physical_plan(enrichment.volume_report(spark, tiny_catalog_dir))
    assert re.search(r"sha2\(cast\(overview#\d+ as binary\), 256\)", plan)


def test_force_refresh_copies_retained_documents_without_shuffle(
    spark, tiny_catalog_dir, stored_plans
):
    extraction.extract_force_refresh(spark, tiny_catalog_dir)
    assert not any("FullOuter" in plan for plan in stored_plans)
    assert (
        "LeftAnti" in stored_plans[-1]
        and "Exchange hashpartitioning" not in stored_plans[-1]
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism + 1)
    assert repartition_small_scan(df) is df


def make_skewed_bridge(spark, hot_movie_id):
    movie_id = (
        when(col("id") % 3 == 0, hot_movie_id)
        .otherwise(col("id") % 2000)
        .alias("movie_id")
    )
    name = md5(col("id").cast("string"))
    return spark.range(30_000, numPartitions=8).select(
        col("id").alias("row_no"),
        movie_id,
        col("id").alias("keyword_id"),
        name.alias("keyword_name"),
    )


def test_bridge_join_splits_skewed_partition(spark, like_a_cluster, configure):
    configure(TINY_SKEW_LIMITS)
    genres_df = make_skewed_bridge(spark, 7).withColumnRenamed(
        "keyword_name", "genre_name"
    )
    joined_df = serving.join_entries(
        genres_df, spark.range(2000).withColumn("revenue", lit(1.0))
    )
    assert "skew=true" in get_physical_plan(serving.revenue_by_genre(joined_df))


@pytest.mark.parametrize("forced", ["true", "false"])
def test_partition_skewed_by_unmatched_key_is_split_before_grouping(
    spark, like_a_cluster, configure, forced
):
    configure({**TINY_SKEW_LIMITS, FORCE_SKEW_SPLITTING: forced})
    genres_df = make_skewed_bridge(spark, 7).toDF(
        "row_no", "movie_id", *GENRES.entry_columns
    )
    tables = {KEYWORDS.table: make_skewed_bridge(spark, -1), GENRES.table: genres_df}
    nested_df = nesting.embed_lists(spark.range(2000), tables, [KEYWORDS, GENRES])
    assert "skew=true" in get_physical_plan(nested_df)
    sizes = [(len(row.keywords), len(row.genres)) for row in nested_df.collect()]
    assert (len(sizes), *map(sum, zip(*sizes))) == (2000, 20_000, 30_000)


def test_movies_and_unskewed_bridge_are_shuffled_once(spark, like_a_cluster, configure):
    configure({FORCE_SKEW_SPLITTING: "false", "spark.sql.shuffle.partitions": "37"})
    movies_df = repartition_small_scan(
        spark.range(2000, numPartitions=1).withColumn(
            "title", col("id").cast("string")
        ),
        "id",
    )
    nested_df = nesting.embed_lists(
        movies_df,
        {KEYWORDS.table: make_skewed_bridge(spark, col("id") % 2000)},
        [KEYWORDS],
    )
    plan = get_physical_plan(nested_df)
    assert "REBALANCE" not in plan and "ENSURE_REQUIREMENTS" not in plan
    assert [len(row.keywords) for row in nested_df.collect()] == [15] * 2000
