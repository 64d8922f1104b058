"""Test ranking, sampling, joins, parsing and distributions on synthetic data."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    md5,
    parse_json,
    repeat,
    spark_partition_id,
)

from cinelake.functions.coercion import to_number
from cinelake.functions.numeric import log_bin
from cinelake.functions.text import (
    collapse_white_space,
    strip_control_characters,
    terms,
)
from cinelake.operators import distributions, parsing
from cinelake.operators.joins import fits_broadcast, lookup_join
from cinelake.operators.parsing import parse_json_objects
from cinelake.operators.profile import profile_tables, sketch_tables
from cinelake.operators.ranking import add_row_numbers
from tests.support import get_physical_plan, collect_sorted_tuples


def evaluate(spark, function, values):
    return [
        row[0]
        for row in spark.range(1)
        .select(explode(lit(values)))
        .select(function(col("col")))
        .collect()
    ]


def test_is_json_requires_exactly_one_strictly_valid_value(spark):
    # Synthetic, deliberately malformed JSON.
    invalid = [
        *(
            "",
            " ",
            "{",
            "{'a': 1}",
            '{"a": 1,}',
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": "raw\ttab"}',
            "\ufeff{}",
        ),
        *("{}{}", "{} x", "{},{}", "{}]", '{},{"_seal": 1}]', "{} // note", "{}\f"),
    ]
    non_objects = ["null", "1", '"{}"', "[{}]", "true"]
    objects = ["{}", ' \n{"a": [1, {"b": null}]}\r\n', '{"_seal": 5}']
    df = spark.createDataFrame(
        [(text,) for text in [None, *invalid, *non_objects, *objects]], "text string"
    )
    parsed_df = parse_json_objects(df, col("text"), {"a": "variant"})
    assert {
        row.text: (row.is_json, row.doc is not None) for row in parsed_df.collect()
    } == {
        **dict.fromkeys([None, *invalid], (False, False)),
        **dict.fromkeys(non_objects, (True, False)),
        **dict.fromkeys(objects, (True, True)),
    }


def test_valid_json_with_large_string_is_parsed_and_not_flagged_invalid(
    spark, monkeypatch
):
    def parse_with_suffix(suffix):
        text = concat(
            lit('{"a": "'), repeat(col("id").cast("string"), 21_000_000), lit(suffix)
        )
        parsed_df = parse_json_objects(
            spark.range(1, numPartitions=1), text, {"a": "string", "b": "variant"}
        )
        return tuple(
            parsed_df.select(
                "is_json", F.length("doc.a"), col("doc.b").cast("int")
            ).first()
        )

    assert parse_with_suffix('", "b": 5}') == (True, 21_000_000, 5)
    assert (
        parse_with_suffix('"} {}')
        == parse_with_suffix("\", 'b': 5}")
        == (False, None, None)
    )
    monkeypatch.setattr(parsing, "MAX_DOCUMENT_BYTES", 20_500_000)
    with pytest.raises(SparkRuntimeException, match="this large"):
        parse_with_suffix("")


def test_to_number_accepts_only_json_numbers_and_decimal_strings(spark):
    valid = {
        "12": 12,
        "-0.5": -0.5,
        "1e30": 1e30,
        "2.5e-9": 2.5e-9,
        '"12"': 12,
        '"-1.25"': -1.25,
    }
    invalid = [
        '""',
        '"N/A"',
        '"1,200"',
        '"1e5"',
        '"NaN"',
        '"12d"',
        '"12\\n"',
        "true",
        "null",
        "[1]",
        "1e999",
    ]
    actual = evaluate(
        spark, lambda text: to_number(parse_json(text)), [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_text_functions(spark):
    assert evaluate(
        spark, strip_control_characters, ["a\x00\x07\x0b\x1fb\t\n\r\x7f"]
    ) == ["ab\t\n\r\x7f"]
    whitespace_cases = [" a\u00a0 b\tc  d\u202fe\u3000", "\u2028", "a\u200bb"]
    assert evaluate(spark, collapse_white_space, whitespace_cases) == [
        "a b c d e",
        "",
        "a\u200bb",
    ]
    assert evaluate(spark, terms, ["L'ÉTÉ x_1 cafe\u0301s 7 42 ШУМ"]) == [
        ["été", "x_1", "cafe", "42", "шум"]
    ]


def test_powers_of_ten_are_lower_edges_of_log_bins(spark):
    exponents = range(-12, 16)
    assert evaluate(spark, log_bin, [float(f"1e{e}") for e in exponents]) == [
        10 * e for e in exponents
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, like_a_cluster):
    df = spark.range(3000).select(md5(col("id").cast("string")).alias("name"))
    numbered_df = add_row_numbers(df, ["name"], "n", start=5)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [n for _, n in collect_sorted_tuples(numbered_df, "name", "n")] == list(
        range(5, 3005)
    )


def test_large_lookup_join_broadcasts_only_hot_keys_without_losing_rows(
    spark, like_a_cluster
):
    facts_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id % 500) AS key")
    lookup_df = facts_df.groupBy("key").count().where("key != 7")
    joined_df = lookup_join(facts_df, lookup_df, "key", "count")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        facts_df.join(lookup_df, "key")
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1000
    )


def test_broadcast_size_estimate_includes_string_length(spark):
    assert fits_broadcast(spark.range(100).withColumn("text", lit("x")))
    assert not fits_broadcast(
        spark.range(100).withColumn("text", repeat(lit("x"), 1 << 20))
    )


def test_density_matches_exact_kde_including_tails(spark):
    values = np.append(np.random.default_rng(3).gamma(2, 3, 4000), 400)
    curve = distributions.density_curves(
        spark.createDataFrame(pd.DataFrame({"v": values})), ["v"]
    ).toPandas()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((curve.x.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2)
    assert len(curve) == 200 and (curve.density == 0).any()
    np.testing.assert_allclose(
        curve.density,
        kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi),
        1e-9,
        1e-300,
    )


def test_histogram_assigns_decimal_edges_to_upper_bin_and_max_to_last_bin(spark):
    df = spark.createDataFrame([(step / 10,) for step in range(31)], "v double")
    assert [
        n
        for _, n in collect_sorted_tuples(
            distributions.histograms(df, ["v"]), "bin_no", "n"
        )
    ] == [1] * 29 + [2]


@pytest.mark.parametrize("method", [profile_tables, sketch_tables])
def test_distinct_count_normalizes_signed_zero_and_includes_empty_string(spark, method):
    df = spark.createDataFrame(
        [(0.0, ""), (-0.0, "a"), (None, "A"), (None, None)], "x double, s string"
    )
    assert {row.column_name: row[-1] for row in method({"t": df}).collect()} == {
        "x": 1,
        "s": 3,
    }


def test_correlations_use_pairwise_complete_rows(spark):
    df = spark.createDataFrame(
        [(1, 2, 0.1), (2, None, 0.1), (3, 5, 0.1), (10, 9, 0.1)],
        "a int, b int, c double",
    )
    matrix = {
        (a, b): (n, r)
        for a, b, n, r in collect_sorted_tuples(
            distributions.correlations(df, ["a", "b", "c"])
        )
    }
    assert (
        matrix["a", "b"]
        == matrix["b", "a"]
        == (3, pytest.approx(np.corrcoef([1, 3, 10], [2, 5, 9])[0, 1]))
    )
    assert matrix["a", "c"] == matrix["c", "c"] == (4, None)


def test_correlations_match_pandas_across_batches_with_nulls_constants_and_large_offsets(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = np.random.default_rng(4)
    trend = np.linspace(0, 5, 3000) + rng.normal(size=3000)
    pdf = pd.DataFrame(
        {
            "trend": trend,
            "offset": 1e9 + trend + rng.normal(size=3000),
            "gappy": trend**2,
        }
    )
    pdf.loc[pdf.index % 3 > 0, "gappy"] = None
    pdf["constant_where_gappy_is_known"] = np.where(pdf.gappy.isna(), 1e12, 0.1)
    actual = distributions.correlations(
        spark.createDataFrame(pa.table(pdf)), list(pdf)
    ).toPandas()
    matrix = actual.pivot(
        index="column_a", columns="column_b", values="correlation"
    ).loc[list(pdf), list(pdf)]
    np.testing.assert_allclose(matrix, pdf.corr(), atol=1e-6)


def test_long_strings_differing_only_in_suffix_count_as_distinct(spark):
    df = spark.createDataFrame(
        [("x" * length + suffix,) for length in (30, 31, 5000) for suffix in "abb"],
        "s string",
    )
    assert profile_tables({"t": df}).first().n_unique == 6


def test_broadcast_size_estimate_includes_hash_table_overhead(spark):
    assert fits_broadcast(spark.range(200_000))
    assert not fits_broadcast(spark.range(2_000_000))
