import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cinelake.operators.quantiles import (
    RankSelector,
    percentiles_by_group,
    bounding_ranks,
)
from cinelake.plans.statistics import (
    TIER_PROBABILITIES,
    CatalogStatistics,
    measure_catalog,
)
from tests.support import table

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.7, 0.99, 1]


@pytest.mark.parametrize("cells_per_split", [16, 2048])
def test_percentiles_are_exact_regardless_of_cells_per_split(spark, cells_per_split):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "long_tail": rng.lognormal(10, 4, 5000),
            "signed": rng.normal(0, 1e-3, 5000),
            "one_third_tied": np.where(
                rng.random(5000) < 1 / 3, 7.0, rng.normal(7, 0.01, 5000)
            ),
            "nearly_equal": 1e9 + rng.random(5000) * 1e-3,
            "constant": np.full(5000, -2.5),
            "mostly_missing": np.where(
                rng.random(5000) < 0.99, np.nan, rng.random(5000)
            ),
        }
    )
    df = spark.createDataFrame(pdf).repartition(7)
    selector = RankSelector.of_columns(df, list(pdf), cells_per_split=cells_per_split)
    for name, actual in selector.percentiles(PROBABILITIES).items():
        assert actual == pytest.approx(
            np.nanquantile(pdf[name], PROBABILITIES), rel=1e-12, abs=0
        ), name
        assert selector.n_missing[name] == pdf[name].isna().sum()


def test_rank_selection_is_exact_for_bigints_beyond_double_precision(spark):
    values = [-(2**63), *range(2**62, 2**62 + 300), 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in values], "x bigint")
    ranks = [0, 1, 150, 151, 301]
    actual = RankSelector.of_columns(df, ["x"], cells_per_split=8).select({"x": ranks})
    assert actual == {"x": {rank: values[rank] for rank in ranks}}


def test_all_null_column_has_null_percentiles(spark):
    selector = RankSelector.of_columns(
        spark.createDataFrame([(None,)], "x double"), ["x"]
    )
    assert selector.percentiles([0.5]) == {"x": [None]}
    with pytest.raises(IndexError):
        selector.select({"x": [0]})


def test_bounding_ranks_returns_exact_rank_despite_floating_point_error():
    assert 90 * 0.7 != 63
    assert bounding_ranks(91, 0.7) == (63,)


def test_group_percentiles_are_exact_for_skewed_groups(spark, like_a_cluster):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"g": np.where(rng.random(4000) < 0.6, 50, rng.integers(0, 900, 4000))}
    )
    pdf["v"] = rng.integers(-2000, 2000, 4000) / 8
    actual = percentiles_by_group(
        spark.createDataFrame(pdf), "g", "v", {"q1": 0.25, "median": 0.5}
    ).toPandas()
    expected = pdf.groupby("g").v.quantile([0.25, 0.5]).unstack()
    np.testing.assert_allclose(actual.set_index("g").sort_index(), expected)


def test_null_value_rows_count_in_aggregates_but_not_percentiles(
    spark, like_a_cluster, stored_plans
):
    rows = [
        (1, None, 5),
        (1, None, 6),
        (1, 2.0, 1),
        (1, 2.0, 1),
        (1, 8.0, None),
        (1, 9.0, 3),
        (2, None, None),
    ]
    df = spark.createDataFrame([*rows, (None, 1.0, 1)], "g long, v double, w long")
    result_df = percentiles_by_group(
        df, "g", "v", {"least": 0.0, "median": 0.5}, n=count("*"), weight=F.sum("w")
    )
    assert sorted(result_df.collect()) == [
        (1, 6, 16, 2.0, 5.0),
        (2, 1, None, None, None),
    ]
    assert len(stored_plans) == 1


@pytest.mark.parametrize(
    "budgets",
    [
        [None] * 5 + [100.0, 101, 102, 103, 104, 105, 1e6, -4],
        [None] * 3 + [-100.0, -101, -102, -103, -104, 50],
        [None, -9.0, -3, 0, 0, 2, 5, 900],
        [5.0, 5, 5, 5, 90],
    ],
    ids=["caps above zero", "caps below zero", "caps around zero", "no caps"],
)
def test_tier_edges_match_quantiles_of_capped_zero_filled_column(spark, budgets):
    column = pd.Series(budgets, dtype=float)
    q1, q3 = column.quantile([0.25, 0.75])
    capped = (
        column.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) if q3 > q1 else column
    )
    movies_df = table(
        spark,
        "movies",
        [{"id": n, "budget": budget} for n, budget in enumerate(budgets)],
    )
    statistics = measure_catalog(movies_df, ["budget_tier"], high_marks=["budget"])
    assert statistics.tier_edges["budget"] == pytest.approx(
        list(capped.fillna(0).quantile(TIER_PROBABILITIES))
    )
    assert statistics.high_marks["budget"] == pytest.approx(capped.quantile(0.7))


def test_statistics_save_load_round_trip(spark, tmp_path):
    movies_df = table(
        spark,
        "movies",
        [{"id": n, "revenue": n / 3, "vote_count": float(n)} for n in range(9)],
    )
    statistics = measure_catalog(movies_df, high_marks=["vote_count"], fence_factor=3)
    statistics.save(spark, str(tmp_path))
    assert CatalogStatistics.load(spark, str(tmp_path)) == statistics
