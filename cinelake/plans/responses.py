"""Classify movie API responses as usable or failed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from cinelake.plans.cleaning import parse_documents, read_scalar

USABLE = "usable"
FETCH_ORDER = ("fetched_at", "response_id")


def with_outcome(responses: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add ``outcome``, the unmodified ``title``, and ``doc`` with the given raw fields.

    A response is usable if it has status 200 and its body is a single JSON object with a non-empty
    title. Otherwise the outcome identifies the first failed check. Also supports streaming DataFrames.
    """
    status = col("http_status")
    parsed = parse_documents(
        responses, when(status == 200, col("body_text")), ["title", *fields]
    )
    outcome = (
        when(status.isNull(), "network_error")
        .when(status == 429, "rate_limited")
        .when(status != 200, "http_error")
        .when(isnull("doc"), "bad_body")
        .when(col("title") != "", USABLE)
        .otherwise("untitled")
    )
    return (
        parsed.withColumn("title", read_scalar("title"))
        .withColumn("outcome", outcome)
        .drop("is_json")
    )


def usable_responses(responses: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the responses that :func:`with_outcome` marks usable. Failed requests are filtered out at the scan."""
    classified = with_outcome(responses.filter("http_status = 200"), fields)
    return classified.filter(col("outcome") == USABLE).drop("outcome")
