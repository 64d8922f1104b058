"""Test term counts for documents with repeated rows that span Arrow batch boundaries."""

from cinelake.operators.tfidf import count_terms
from tests.support import get_physical_plan


def test_counts_terms_across_batches_without_shuffling_terms(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        (1, "red fox red"),
        (1, "fox"),
        (1, "fox"),
        (1, "Red"),
        (1, None),
        (2, ""),
        (3, "fox"),
        (None, "owl"),
    ]
    counts_df = count_terms(
        spark.createDataFrame(
            [*rows, (None, "owl owl"), (4, None)], "id long, text string"
        )
    )
    expected = {(1, "red", 3), (1, "fox", 3), (3, "fox", 1), (None, "owl", 3)}
    actual = counts_df.collect()
    assert len(actual) == 4 and set(map(tuple, actual)) == expected
    assert not any(
        "term#" in line
        for line in get_physical_plan(counts_df).splitlines()
        if "Exchange" in line
    )
