"""Join helpers that check table size before broadcasting and handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 100_000

# Per-row overhead of a join's hash table: a copy of the key, length fields, a pointer and half-empty slots.
_HASH_ENTRY_BYTES = 88


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` as a join hash table is within the broadcast limit.

    Supports numeric, string and numeric array columns. Triggers a scan, so ``rows`` should be materialized.
    """
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, sql_type in rows.dtypes
        if sql_type == "string"
    ]
    array_sizes = [
        f"coalesce(8L * array_size(`{name}`), 0)"
        for name, sql_type in rows.dtypes
        if "array" in sql_type
    ]
    row_bytes = " + ".join(
        [
            f"{_HASH_ENTRY_BYTES + 8 * (len(rows.columns) + 1)}L",
            *string_sizes,
            *array_sizes,
        ]
    )
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return broadcast(rows) if fits_broadcast(rows) else rows


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` at scan time with a broadcast semi join on ``filter_keys``, if the keys fit the broadcast limit.

    Otherwise return ``rows`` unchanged. This is only an optimisation, so callers must not rely on the filtering.
    Null keys are treated as equal.
    """
    keys = filter_keys.select(col(key).alias("_wanted"))
    if not fits_broadcast(keys):
        return rows
    return rows.join(broadcast(keys), col(key).eqNullSafe(col("_wanted")), "left_semi")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, frequency: str
) -> DataFrame:
    """Inner-join a skewed fact table to a materialized lookup table with one row per key.

    ``frequency`` names the lookup column holding each key's fact row count. A small lookup table is
    broadcast in full. Otherwise only the hot keys, those with more than ``1 / MAX_HOT_KEYS`` of all
    fact rows, are broadcast; there can be at most ``MAX_HOT_KEYS`` of them. The remaining fact rows
    have no hot keys and use a shuffle join.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key)
    hot_lookup = lookup.filter(
        col(frequency) > lookup.agg(F.sum(frequency)).first()[0] / MAX_HOT_KEYS
    )
    non_skewed_facts = facts.join(broadcast(hot_lookup.select(key)), key, "left_anti")
    return facts.join(broadcast(hot_lookup), key).unionByName(
        non_skewed_facts.join(lookup, key)
    )
