"""Test that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_matches_sql, get_queries_with_sql

QUERIES = get_queries_with_sql()

pytestmark = pytest.mark.parametrize("name", QUERIES)


def check_query_matches_sql(spark, name, data_dir):
    query, sql = QUERIES[name]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, sql, data_dir)
    return result_df


def test_matches_sql_on_sample_catalog(spark, catalog_dir, stored_plans, name):
    result_plan = (
        check_query_matches_sql(spark, name, catalog_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not any(operator in plan for plan in [*stored_plans, result_plan])


def test_matches_sql_on_edge_cases_across_partitions(
    spark, awkward_dir, like_a_cluster, name
):
    check_query_matches_sql(spark, name, awkward_dir)


def test_matches_sql_on_nearly_empty_tables(spark, bare_dir, name):
    check_query_matches_sql(spark, name, bare_dir)
