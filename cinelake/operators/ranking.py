"""Top-k selection and global row numbering without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from cinelake.functions.numeric import sql_number
from cinelake.sources.storage import stage

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def top_rows(df: DataFrame, order: Order, k: int, rank: str = "rank_no") -> DataFrame:
    """Return the first ``k`` rows by ``order``, ranked from 1. Each task emits only its local top ``k``."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.withColumn(rank, row_number().over(Window.orderBy(*order)))


def top_rows_per_group(
    df: DataFrame, group_col: str, order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with ``rank_no`` starting at 1.

    Spark also applies the limit before the shuffle, so even a large group shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def add_row_numbers(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively by ``order``, which must not have ties.

    After a distributed sort, each row's number is its offset within its partition plus the sizes of
    the preceding partitions. Staging the sorted rows fixes the sampled range boundaries and enables
    file skipping when reading a single range, such as one bridge's rows.
    """
    staged = stage(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id()),
        "numbered",
    )
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(staged.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    partition_offset = expr(f"array({', '.join(map(sql_number, partition_offsets))})")[
        partition_id
    ]
    row_offset = col("_place").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return staged.withColumn(output_col, partition_offset + row_offset).drop("_place")


def slice_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows by ``order`` into evenly sized slices, adding the partition ID as ``_slice``.

    A running total over a large group can then be computed per slice and merged afterwards.
    """
    return df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
